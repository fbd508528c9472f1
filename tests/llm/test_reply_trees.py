"""Reply trees: the best branch is formatted. All messages are made up for the test."""

from pyspark.sql import functions as F

from thermocline.llm import chat


def test_best_branches_read_back(spark):
    long = [(4, i, i - 1 if i else None, "assistant" if i % 2 else "user", f"t{i}", 1.0) for i in range(21)]
    rows = [
        (1, 1, None, "user", "q", 1.0),
        (1, 2, 1, "assistant", "a", 0.5),
        (1, 3, 1, "assistant", "b <|im_end|>", 2.0),
        (1, 4, 3, "user", "more", None),
        (2, 7, 8, "user", "cycle", 1.0),
        (2, 8, 7, "assistant", "cycle", 1.0),
        (3, 1, 99, "user", "only", 1.0),
        *long,
    ]
    messages = spark.createDataFrame(rows, "t int, n int, p int, role string, text string, score double")
    trees = chat.format_reply_trees(messages, "t", "n", "p", score_column="score")
    found = trees.select("tree", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {row["tree"]: [tuple(turn) for turn in row["turns"]] for row in found} == {
        1: [("user", "q"), ("assistant", "b <|im_end|>"), ("user", "more")],
        3: [("user", "only")],
        4: [(row[3], row[4]) for row in long],
    }
