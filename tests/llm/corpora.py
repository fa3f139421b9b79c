"""Small invented corpora for the tests: texts of random words, with odd rows among them."""

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score double, _key string"


def words(text):
    """Lower-cased words of a text, found letter by letter."""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n, vocabulary=400):
    """``n`` invented words."""
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


#: Null, empty, without words, one word, signs, non-ASCII, a very long text and repeated rows; columns that results use too.
ODD = [(1, None), (2, ""), (3, " .,! \n"), (4, "Word"), (5, "Čapek's naïve 日本語 text\tand\r\nmore"), (6, prose(6, 30_000)),
       (7, "the same row"), (7, "the same row"), (8, "the same row"), (None, "no key"), (None, None)]


def odd_documents(spark, more=()):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in [*ODD, *more]], SCHEMA)
