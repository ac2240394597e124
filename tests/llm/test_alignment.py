"""Token alignment against encoding every whole text, on small rows made up for the tests."""

import collections
import hashlib
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tidepool.llm import alignment, jobs
from tidepool.llm.tokens import tokenizer_file

LONG = "The quick brown fox, naïve façade 漢字.\n" * 8000
TEXTS = [
    None, "", " ", "  ", "a", "Hello  world ", "hello\n\n world\t x", "it's <|endoftext|> <s> here</s>", "▁odd ▁ bytes", "a\x00b", "x" * 3000, "é́ 漢字かな 🙂🙂",
    "  b 　 c", "<0x41> 3.14 don 't", LONG, "again and again", *["again and again"] * 40, "a \r\n b",
]


def whole(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> tuple[list, list] | None:
    """Ids and ends of the tokens of both sides, each text encoded at once."""
    if not text:
        return None
    decode = decoders.ByteLevel()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = alignment.byte_characters()
    assert decode.decode([a.id_to_token(i) for i in ids_a]) == " " + text
    parts_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(parts_b) != (" " + text).encode():
        return None
    return [list(zip(ids, accumulate(map(len, parts)), strict=True)) for ids, parts in ((ids_a, parts_a), (ids_b, parts_b))]


def expected(texts: list) -> set:
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    done = {text: whole(text, a, b) for text in set(texts)}
    counts, links = collections.Counter(), {}
    for text in texts:
        if done[text]:
            ends = {end: i for i, end in done[text][1]}
            links[text] = [(i, ends[end]) for i, end in done[text][0] if end in ends]
            counts.update(links[text])
    best = collections.Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    rows = set()
    for k, text in enumerate(texts):
        if not done[text]:
            rows.add((k, 0, 0, 0, 0, 0, 0, ""))
            continue
        side_a, side_b = done[text]
        cuts = sorted({e for _, e in side_a} & {e for _, e in side_b})
        groups = {end: ([], []) for end in cuts}
        for side, tokens in enumerate((side_a, side_b)):
            at = 0
            for i, end in tokens:
                groups[cuts[at]][side].append(str(i))
                at += end == cuts[at]
        written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups.values())
        own = links[text]
        rows.add((k, len(side_a), len(side_b), len(cuts), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), hashlib.sha256(written.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("texts", [TEXTS, [], [None, ""]])
def test_job_equals_whole_texts(spark, tmp_path, texts):
    rows = spark.createDataFrame([(k, text, 5) for k, text in enumerate(texts)], "doc_id long, text string, n_a int")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.token_alignment(spark, str(tmp_path))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = [tuple(r) for r in got.select(names).collect()]
    assert set(rows) == expected(texts) and len(rows) == len(texts)


def test_documents_equal_whole_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    assert [r.doc_id for r in docs] == list(range(len(docs)))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {tuple(r) for r in jobs.token_alignment(spark, sf001).select(names).collect()} == expected([r.text for r in docs])
