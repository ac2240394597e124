"""The tagger finds forms that the patterns miss, which the test makes up and writes into documents it has not seen."""

import random

from tidepool.llm import personal_data


def test_recall_of_forms_beyond_the_patterns(spark, sf01):
    texts = [r.text[:600] for r in spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) > 200").orderBy("doc_id").collect()]
    tagger = personal_data.train_tagger(texts[:300])
    rng, rows, wanted = random.Random(5), [], {}
    for k, text in enumerate(texts[300:700]):
        written, (start, kind, end) = personal_data.write_form(text, rng)
        rows.append((k, written))
        wanted[k] = f"{personal_data.KINDS[kind]}:{start}:{end}"
    find = lambda rows, tagger: {r.doc_id: set(r.spans.split(",")) - {""} for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    with_tagger, patterns = find(rows, tagger), find(rows, None)
    assert sum(wanted[k] in patterns[k] for k in wanted) < 0.1 * len(wanted)
    assert sum(wanted[k] in with_tagger[k] for k in wanted) > 0.8 * len(wanted)
    assert all(patterns[k] <= with_tagger[k] for k in wanted)
    clean = list(enumerate(texts[300:700]))
    assert sum(map(len, find(clean, tagger).values())) <= sum(map(len, find(clean, None).values())) + 4
