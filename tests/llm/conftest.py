import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size int, start string, gram string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (id, text[, lang[, source]]) rows, with
    further columns whose names operators use themselves."""

    def build(*rows, parts=2):
        full = [(*row, *(None,) * (4 - len(row)), 1, "x", "y") for row in rows]
        return spark.createDataFrame(full, COLUMNS).repartition(parts)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, non-Latin and very long texts, made up for the tests."""
    long = " ".join(f"word{i % 997} and, THEN some{i}!" for i in range(6000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "The  cat's 12 hats.\nThe  cat's 12 hats."), (5, "Ünïcode — 北京 ½ <|endoftext|> é"),
            (6, long), (7, long), (8, "a"), (9, "\x01\x01 odd\x1cseparators\xa0here "), (-5, "x" * 70_000)]
