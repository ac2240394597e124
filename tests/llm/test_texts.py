"""The text operators against brute-force versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from tidepool.llm import decontamination, language_id, near_duplicates, packing, personal_data, quality_model, quality_rules, repeated_text, secret_scan, token_files
from tidepool.llm.automata import Automaton, parse
from tidepool.llm.tokens import TextEncoder, tokenizer_file
from tidepool.session import scratch_dir

SCHEMA = "doc_id long, text string, n_words string, spans string, row int, lang string"  # names that operators also use
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeionrst", k=rng.randint(1, 8))) for _ in range(n))


LONG = prose(1, 3000)
PASSAGE = prose(2, 60)
TEXTS = [
    None, "", " \n ", "a", "one two", LONG, LONG, LONG + " end", PASSAGE, f"{prose(3, 30)}\n{PASSAGE} {prose(4, 30)}", f"{PASSAGE}.{PASSAGE}", "é " * 150, "x" * 5000,
    "Größe  straße\t　漢字 don't <|endoftext|> 3.14", prose(5, 80), prose(5, 80).upper(), prose(5, 79) + " other",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", None, 1, None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, PASSAGE, "x", None, 1, None), (None, None, "x", None, 1, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encode = TextEncoder(tokenizer_file(name), cached_words=50)
    for text in [*TEXTS, "a  b", " a ", "a \n b", "a's\nb.\n\nC", "É́ İ ΑΣ. 'll", "a <|endoftext|> b", "A<|startoftext|><|endoftext|>", "a <|ENDOFTEXT|> b"]:
        assert encode(text) == array("I", tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes()


def test_token_files_round_trip(spark, docs, none):
    folder, path = scratch_dir(spark, "test") + "/corpus", tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, folder, path, 50256)
    rows = sorted(token_files.read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, *sorted([*range(len(TEXTS)), 8])]
    encode, at = TextEncoder(path), 0
    for r in rows:
        ids = array("I", r.ids).tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(ids))
        at += r.n_tokens
        if r.doc_id is not None:
            assert ids == encode(TEXTS[r.doc_id]) + (50256).to_bytes(4, "little")
    first = min(f for f in os.listdir(folder.removeprefix("file:")) if f.startswith("part-"))
    file = token_files.TokenFile(f"{folder}/{first}")
    assert [file.tokens(end - 1, end).tolist() for end in file.ends] == [[50256]] * file.n
    token_files.write_token_files(none, folder + "2", path, 1)
    assert token_files.read_token_files(spark, folder + "2").count() == 0


def test_sequences_are_gapless_and_few(docs, none):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_pieces(packing.token_pieces(docs, path, 0, 128), 128).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 128
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 128) + 1
    cut = sorted((p.piece, p.start, p.length) for p in pieces if p.doc_id == 5)
    assert all(n == 128 for _, _, n in cut[1:]) and [s for _, s, _ in cut] == [sum(n for *_, n in cut[:k]) for k in range(len(cut))]
    assert packing.pack_pieces(packing.token_pieces(none, path, 0, 128), 128).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(7)
    counts = dict(collections.Counter(rng.randint(1, 500) for _ in range(3000)))
    placed, held = collections.Counter(), collections.Counter()
    for length, first, n, sequence, offset in packing.plan_sequences(counts, 500, groups=40):
        for k in range(n):
            placed[length, first + k] += 1
            held[sequence + k] += length
    assert set(placed.values()) == {1} and len(placed) == 3000 and max(held.values()) <= 500


@pytest.mark.parametrize("records", [repeated_text.RECORDS, 5])
def test_repeats_equal_brute_force(spark, docs, none, records):
    """Also where a passage has many different surroundings, more than one task may compare."""
    around = [(None, f"{prose(k, 30)[:-k]}{prose(50 + k % 3, 20)} {PASSAGE} {prose(60 + k % 4, 20)}{prose(k, 40)}") for k in range(30, 60)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(around + around[:1] * 20, "doc_id long, text string"))
    rows = docs.select("doc_id", "text").collect()
    times = collections.Counter(raw[p : p + 200] for r in rows if (raw := (r.text or "").encode()) for p in range(len(raw) - 199))
    want = collections.Counter()
    for r in rows:
        raw = (r.text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 199):
            if times[raw[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        left = bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        want[r.doc_id, len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(left).hexdigest()] += 1
    assert collections.Counter(map(tuple, repeated_text.remove_repeats(docs, records=records).collect())) == want
    assert repeated_text.remove_repeats(none).count() == 0


def near_groups(texts: list) -> tuple[dict, dict]:
    """The set of each text's runs of three words, and the smallest place linked with it, by comparing all pairs."""
    sets = {}
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sets, group


def test_near_duplicates_equal_brute_force(docs, none):
    sets, group = near_groups(TEXTS)
    got = near_duplicates.group_near_duplicates(docs, 3, 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {(k, len(sets[k]), group[k], group[k] == k) for k in sets}
    assert {(r.component_id, r.kept) for r in got if r.doc_id is None} == {(8, False), (None, True)}
    assert near_duplicates.group_near_duplicates(none).count() == 0


@pytest.mark.parametrize("edits", [(0, 8), (3, 8)])
def test_edited_copies_of_one_text_equal_brute_force(spark, edits):
    """Many copies, most of them linked with few or none of the others; with the text they come from, and without."""
    rng, texts = random.Random(7), []
    for _ in range(400):
        words = prose(6, 150).split()
        for _ in range(rng.randint(*edits)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [rng.choice(["some", "other", "word"])]
        texts.append(" ".join(words))
    _, group = near_groups(texts)
    assert 20 < len(set(group.values())) < 380
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(k, 80) for k in range(20, 24))
    rows = [(None, a), (None, a), (None, a + " end"), (1, b), (1, b), (2, c), (3, c + " end"), (3, d), (None, d), (4, None), (None, "")]
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "doc_id long, text string, row int").repartition(3)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in kept.collect()))
    assert got == sorted([(0, a), (1, b), (2, c), (3, d), (4, ""), (0, "")])


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([((k * 7919) % 1000, ((k + 1) * 7919) % 1000) for k in range(300)], "a long, b long")
    assert near_duplicates.components(links).select("component").distinct().count() == 1


def test_quality_counts_and_verdicts(docs, none):
    spam = "buy now " * 40
    facts = quality_rules.TextFacts(f"{spam}\n{spam}\n# x")
    assert (facts.n_words, facts.n_dup_lines, facts.n_symbols, facts.n_repeat_words) == (162, 1, 1, 160)
    got = by_id(quality_rules.judge_quality(docs))
    assert not got[0].kept and got[14].kept and not got[15].kept
    kept = quality_rules.keep_quality(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} - {None} == {k for k, r in got.items() if r.kept and k is not None}
    assert quality_rules.judge_quality(none).count() == 0


def test_capitals_are_compared_with_letters_of_all_scripts():
    shouts = lambda text: quality_rules.RULES["shouting"](quality_rules.TextFacts(text))
    russian = "Подключите накопитель к разъёму USB и подождите"
    assert not any(map(shouts, [russian, "وصل الجهاز بمنفذ USB ثم انتظر", "请把设备接到 USB 接口然后等待", "Plug it in", "", None]))
    assert all(map(shouts, [russian.upper(), "PLUG it IN", "ΣΥΝΔΕΣΤΕ το USB"]))


def test_benchmark_items_are_found(spark, docs, none):
    words = PASSAGE.split()
    items = spark.createDataFrame([(1, " ".join(words[3:20]).upper()), (1, None), (2, "two"), (3, "..."), (None, "other"), (4, prose(99, 12))], "item_id long, text string")
    got = by_id(decontamination.find_items(docs, items))
    assert (got[9].n_hit, got[9].items) == (17, ["1"]) and (got[4].n_hit, got[4].items) == (1, ["2"]) and got[10].n_hit == 34
    start, end = got[9].spans
    assert TEXTS[9][start:end] == " ".join(words[3:20])
    assert (got[16].n_hit, got[16].items) == (1, []) and got[0].n_words == 0
    assert {r.doc_id for r in decontamination.without_items(docs, items).collect()}.isdisjoint({4, 8, 9, 10, 16})
    assert by_id(decontamination.find_items(docs, items.limit(0)))[9].n_hit == 0
    assert decontamination.find_items(none, items).count() == 0


def test_automata_match_like_regular_expressions():
    pattern = "(ab|b)*c?[x-z]{2}"
    automaton = Automaton([parse(pattern)], anywhere=False)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("abcxyz", k=8))
        match = re.match(pattern, text)
        assert automaton.longest(text.encode().translate(automaton.classes), 0) == (match.end() if match else -1)


def test_secrets_equal_patterns():
    # Made-up credentials and fragments of them.
    patterns = [r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "AKIA([A-Z0-9]+)", "([0-9a-f]+)"]
    find, rng = secret_scan.secret_finder(), random.Random(4)
    parts = ["password", "Secret", "token", "api_key", ":", "=", " ", '"', "é", "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef", "beef", "Z9", "-", "abcdef"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=10))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if len(m[1]) >= (6, 16, 24)[k])
        assert [s for s in find(text) if s[1] < 3] == want


def test_secrets_are_redacted(spark):
    # A made-up password.
    rows = spark.createDataFrame([(1, "é password=hunter2hunter2 ok", 5), (2, None, 0)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secret_scan.redact_secrets(rows).orderBy("doc_id").collect()] == [(1, "é [assign] ok", 13), (2, None, None)]


def test_personal_data(spark, docs, none):
    # Made-up addresses and numbers.
    lines = [f"{prose(k, 6)} {x} {prose(k + 1, 6)}" for k in range(60) for x in (f"ab{k}@mail.example.com", f"10.2.{k}.4", f"+1 (555) 555-01{k:02}", "4539 1488 0343 6467", f"version {k}.0")]
    tagger = personal_data.train_tagger(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(rows, tagger))
    assert (got[0].n_email, got[1].n_ip, got[2].n_phone, got[3].n_card) == (1, 1, 1, 1) and got[4].spans == ""
    assert sum(r.spans.count(",") for r in got.values()) <= 3
    starts = personal_data.windows_of(lines[0])
    tags = tagger.decode(personal_data.np.array([personal_data.encode_window(lines[0][s : s + 64], 64) for s in starts]))
    assert tags.any()
    assert by_id(personal_data.find_personal_data(docs, None))[0].spans == ""
    assert personal_data.find_personal_data(none, tagger).count() == 0


def test_language_held_out_accuracy(spark, docs, none, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet")
    models = language_id.learn_languages(rows.where(language_id.fold(3) != 1))
    held = rows.where(language_id.fold(3) == 1)
    both = language_id.identify_languages(held, models).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in both) > 0.97 * len(both) and all(0 <= r.score <= 1 for r in both)
    got = by_id(language_id.identify_languages(docs, models))
    assert got[0].lang_pred == got[2].lang_pred == "und" and got[3].lang_pred in models.langs
    assert language_id.learn_languages(none) is None
    assert by_id(language_id.identify_languages(docs, None))[3].lang_pred == "und"


def test_quality_held_out_accuracy(spark, docs, sf01):
    rows, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_model.learn_quality(rows, labels.where(language_id.fold(5) != 0))
    both = quality_model.score_quality(rows, model).join(labels.where(language_id.fold(5) == 0), "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in both) > 0.9 * len(both)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())
    assert quality_model.learn_quality(rows, labels.limit(0)).score(*quality_model.features("")) == pytest.approx(0.5, abs=0.1)


def test_pipeline(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        texts = stage(spark, texts, sf001)
        assert texts.columns == docs.columns
    n = texts.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < n < docs.count() and packed.select("doc_id").distinct().count() == n
    assert os.environ["TOKENIZER_DIR"]
