import pytest

from joinery.llm import bpe_codec, decontamination, line_dedup, near_duplicates, quotations, secrets, substring_dedup

LONG = " ".join(f"word{i}" for i in range(40))
OPERATORS = [line_dedup.remove_repeated_lines, substring_dedup.remove_repeats, bpe_codec.encode, near_duplicates.keep_one_of_each_class,
             lambda docs: secrets.find_secrets(docs, [0.0] * secrets.WIDTH ** 2),
             lambda docs: decontamination.remove_contaminated(docs, docs.sparkSession.createDataFrame([(1, "something else entirely")], "item_id long, text string"))]


@pytest.mark.parametrize("operator", OPERATORS)
def test_columns_named_like_working_ones_pass_unchanged(spark, operator):
    rows = [(1, LONG, "a", 1, "b", "c", 2.5), (2, "other\ntext\nof lines", "d", 2, "e", "f", 3.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row_id string, _row_mark int, _row_text string, _spans string, own double")
    names = ["doc_id", "_row_id", "_row_mark", "_row_text", "_spans", "own"]
    assert sorted(map(tuple, operator(docs).select(names).collect())) == [(r[0], *r[2:]) for r in rows]


def test_messages_keep_such_columns(spark):
    messages = spark.createDataFrame([(1, 0, "a", "x")], "conv_id long, turn long, text string, _lines string")
    assert quotations.link_replies(messages).first()["_lines"] == "x"
