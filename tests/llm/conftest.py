import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size int, key string, bits long, "
          "copies int, shard int, start string, `_part` int, component string, taken int, toxic string")
WORDS = "der alte Mann geht am frühen Morgen langsam über die schmale Brücke zum Markt und kauft frisches Brot".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, blank, very long and repeated texts, nulls in all columns, names that could clash."""
    texts = [None, "", " \n\t ", "?", "é İ ß \x1c  \U0001f600 # |", " ".join(WORDS) + ".", " ".join(WORDS) + ".",
             " ".join(WORDS * 3000) + ".", "x" * 300_000, "\n".join(" ".join(WORDS[i:] + WORDS[:i]) + "." for i in range(9))]
    rows = [(i, t, None if i % 3 else "de", None if i % 2 else "a", None, 1, "k", 2, 3, 4, "s", 5, "c", 6, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
