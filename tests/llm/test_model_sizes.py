"""What must hold however large a corpus is, on small rows made up for the tests."""

import random

from tidepool.llm import language_id, token_files


def test_files_are_in_the_order_of_their_partitions():
    names = [f"file:/x/part-{k:05}-ab12-c000.txt" for k in (99_999, 100_000, 10_001, 0, 400_000)]
    assert [token_files.part_number(name) for name in sorted(names, key=token_files.part_number)] == [0, 10_001, 99_999, 100_000, 400_000]


def test_a_rare_language_beside_a_huge_one_is_predicted(spark):
    """The frequent one has over a million different trigrams, each many times as often as any of the rare one."""
    rng = random.Random(3)
    many = ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(60_000)) for _ in range(20)]
    rows = [(k, text, "big") for k, text in enumerate(many * 3)] + [(100, "kura mato kura lisu mato penu", "rare")]
    models = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8))
    asked = spark.createDataFrame([(1, "mato kura lisu"), (2, many[0][:50])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, models).collect()} == {1: "rare", 2: "big"}
