"""Small made-up documents with the odd cases every corpus operator must take."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("source", StringType()), StructField("n_words", StringType())])

SHARED = "This line of text is shared by several documents."
PROSE = " ".join(f"word{i % 97} plain{i % 89}" for i in range(120))

TEXTS = [
    None, "", " ", "\n", "\n\n", "one", "two words", "a a a a a a a a", PROSE, PROSE, PROSE + " tail",
    f"{SHARED}\nfirst\n{SHARED}", f"  {SHARED.upper()}\t\nsecond", f"third\n{SHARED}\r", "x y z \x1c q",
    "ÀÉÎ ßtraße 東京 🙂 é \u0000 end", "long " * 30_000, PROSE.replace("word3 ", "*** ### word3 "),
    f"same line of some length here\n{PROSE}", f"same line of some length here\n{PROSE} more",
]


def documents(spark, repeat_rows: bool = True):
    """The texts above as rows; one has no id, one row occurs twice, and the
    column ``n_words`` clashes with names that operators use."""
    rows = [(i, t, "hot" if i % 3 else None, "own") for i, t in enumerate(TEXTS)]
    rows.append((None, f"{SHARED}\nno id", "other", "own"))
    if repeat_rows:
        rows.append(rows[8])
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
