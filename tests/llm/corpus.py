"""Small test corpora. All text is synthetic."""

import random

from tests.helpers import make_dataframe, get_physical_plan

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo ñu".split()
# Column names that the operators use internally.
COLLIDING_COLUMNS = """doc row size shard slot counts kept rule start part window item place fingerprint
    component_id label score plain origin lot epoch weight line lines template spans data""".split()


def prose(seed, n_words):
    """Generate random lowercase words. Different seeds almost never share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "Solo"),
    (904, "İß ẞ Σς x y 東京 😀 \x00 é <|endoftext|> ~ a~b"),
    (905, prose("long", 30_000)),
    (906, "a" * 20_000),
    (907, "again " * 3000),
    (908, prose("twice", 40)),
    (908, prose("twice", 40)),
    (909, prose("one text", 40)),
    (909, prose("another text under the same id", 40)),
    (None, prose("no id", 40)),
    (None, None),
    (-5, prose("negative id", 40)),
    (2**62, prose("twice", 40)),
]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a corpus DataFrame from the rows, adding every column in ``COLLIDING_COLUMNS``."""
    return make_dataframe(spark, rows, schema).selectExpr(
        "*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS)
    )


def assert_jvm_only(df):
    """Assert that the physical plan runs entirely in the JVM."""
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "MapInArrow")
    )
