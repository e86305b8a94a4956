"""Benchmark decontamination that also finds questions whose numbers, names or units were changed.

Texts become templates, in which such words are typed placeholders. Windows of the templates are
hash-joined with the benchmark's, and matching windows at one shift form an alignment. An alignment
counts only if it fills the item's slots consistently: what was one value must still be one value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labelloop import runtime
from labelloop.functions.expressions import let
from labelloop.llm.documents import doc_id, doc_key, materialize, text
from labelloop.runtime import broadcast_if_small

# A number, a word, or a sign that acts as a unit. Other punctuation is ignored.
TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%°]"
# Any capitalised word may be a name, so no list of names is needed.
NAME = r"^\p{Lu}\p{Ll}"
# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """mm cm km ft meter meters metre metres centimeters centimetres kilometer kilometers
    kilometre kilometres inch inches foot feet yard yards mile miles
    mg kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees""".split()

_BLOOM_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class MatchConfig:
    """When a document counts as containing a benchmark item.

    Windows have ``window`` tokens, or all those of a shorter item, and at least ``min_literals``
    must be no placeholders. An alignment's consistency is the number of the item's distinct slot
    values over the number of distinct (old, new) pairs. Alignments with ``min_consistency`` must
    together cover ``min_tokens`` of the item, or ``min_coverage`` of it.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.85
    min_tokens: int = 13
    min_coverage: float = 0.7


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that it contains.

    The columns are the key ``doc``, ``item_id``, ``n_tokens`` and ``coverage`` of the item, and
    ``n_changed_slots``, which is 0 for a literal copy. Equal items count once, under their least
    id. Null and empty texts match nothing, nor do items of fewer than ``min_literals`` tokens.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    keyed_items = distinct_items.select(
        xxhash64("text").alias("item"), "item_id", "text"
    )
    with (
        materialize(
            _with_token_forms(keyed_items, "item", "item_id"), "items"
        ) as items,
        materialize(_item_windows(items, matching), "item-windows") as index,
    ):
        sizes = dict(index.groupBy("length").count().collect())
        n_windows = sum(sizes.values())
        texts = docs.select(doc_key(), "text")
        windows = _document_windows(texts, sorted(sizes) or [matching.window])
        hits = _join_windows(windows, index, n_windows)
        with materialize(_aggregate_alignments(hits), "alignments") as alignments:
            n_places = alignments.agg(F.sum(size("places"))).first()[0] or 0
            n_tokens = items.agg(F.sum(size("literal"))).first()[0] or 0
            filled = _with_aligned_tokens(alignments, n_places, texts)
            compared = filled.join(broadcast_if_small(items, n_tokens), "item")
            return materialize(
                _find_contained_items(compared, matching), "contained-items"
            ).rows


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Per row ``doc_id``, ``contaminated``, ``n_items`` and the columns of its best-covered item.

    Ties go to the least item id; a clean row has nulls there. Whole texts of any length are read.
    Repeated rows get equal results, null ids are carried, and null texts are clean, as is every row
    if the benchmark is empty. An empty corpus gives no rows. Other columns are ignored.
    """
    found = find_benchmark_items(docs, benchmark, matching)
    evidence = ["item_id", "n_tokens", "coverage", "n_changed_slots"]
    best = F.min(struct(-col("coverage"), *evidence)).alias("best")
    verdicts = found.groupBy("doc").agg(count("*").alias("n_items"), best)
    return (
        docs.select(doc_id(), doc_key())
        .join(broadcast_if_small(verdicts, found.count()), "doc", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            *(f"best.{name}" for name in evidence),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean, with all their columns."""
    found = find_benchmark_items(docs, benchmark, matching).select("doc")
    keyed = docs.select(doc_key(), struct("*").alias("row"))
    return keyed.join(
        broadcast_if_small(found, found.count()), "doc", "left_anti"
    ).select("row.*")


def _tokenize() -> Column:
    return regexp_extract_all(text(), lit(TOKEN), 0)


def _casefold(token: Column) -> Column:
    return replace(lower(token), lit("ß"), lit("ss"))


def _template_token(token: Column, folded: Column) -> Column:
    """A token's placeholder, or its folded form if it has none."""
    return (
        when(((folded >= "0") & (folded < ":")) | folded.isin(NUMBER_WORDS), "<number>")
        .when(folded.isin(UNITS), "<unit>")
        .when((token != folded) & token.rlike(NAME), "<name>")
        .otherwise(folded)
    )


def _is_placeholder(symbol: Column) -> Column:
    return symbol.startswith("<")


def _with_token_forms(rows: DataFrame, *keys: str) -> DataFrame:
    """Each text as its case-folded tokens, ``literal``, and as their ``template``."""
    return (
        rows.select(*keys, _tokenize().alias("tokens"))
        .select(*keys, "tokens", transform("tokens", _casefold).alias("literal"))
        .select(
            *keys,
            "literal",
            zip_with("tokens", "literal", _template_token).alias("template"),
        )
    )


def _hash_tokens(symbols: str) -> Column:
    """Each symbol is hashed once, not once for every window that it is in."""
    return transform(symbols, lambda symbol: xxhash64(symbol))


def _item_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """The windows of each item, also as they look where upper or lower case hides the names."""
    uncased = zip_with("literal", "literal", _template_token)
    length = least(size("form"), lit(matching.window))
    n_literals = size(F.filter("symbols", lambda symbol: ~_is_placeholder(symbol)))
    return (
        items.select(
            "item", explode(array("literal", "template", uncased)).alias("form")
        )
        .select(
            "*",
            length.alias("length"),
            posexplode("form").alias("item_place", "symbol"),
        )
        .withColumn("symbols", F.slice("form", col("item_place") + 1, col("length")))
        .filter(
            (size("symbols") == col("length")) & (n_literals >= matching.min_literals)
        )
        .select(
            xxhash64(_hash_tokens("symbols")).alias("window"),
            "item",
            "item_place",
            "length",
        )
        .distinct()
    )


def _document_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    hashes = [
        xxhash64(F.slice(form, col("place") + 1, length))
        for form in ("literal", "template")
        for length in lengths
    ]
    # An outer explode adds no filter, which would tokenize every text a second time.
    return (
        _with_token_forms(texts, "doc")
        .select(
            "doc", *(_hash_tokens(form).alias(form) for form in ("literal", "template"))
        )
        .select("*", posexplode_outer("literal").alias("place", "token"))
        .select("doc", "place", explode_outer(array(*hashes)).alias("window"))
    )


def _join_windows(windows: DataFrame, index: DataFrame, n_indexed: int) -> DataFrame:
    """The hash join of both sides' windows, without shuffling those of the whole corpus.

    An index that is too large to broadcast is shuffled. A Bloom filter of fixed size then first
    weeds out nearly all windows that are not in it.
    """
    if n_indexed <= runtime.MAX_BROADCAST_KEYS:
        return windows.join(broadcast(index), "window")
    word = pmod("window", _BLOOM_FILTER_WORDS).alias("word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))" for n in (32, 40, 48)
    )
    bloom = index.groupBy(word).agg(expr(f"bit_or({mask})").alias("bits"))
    likely = windows.select("*", word).join(broadcast(bloom), "word")
    return (
        likely.filter(f"({mask}) & ~bits = 0")
        .select(windows.columns)
        .join(index, "window")
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Per document, item and shift, the places of the item that matching windows cover."""
    covered = hits.selectExpr(
        "doc",
        "item",
        "place - item_place AS shift",
        "explode(sequence(item_place, item_place + length - 1)) AS place",
    )
    return covered.groupBy("doc", "item", "shift").agg(
        collect_set("place").alias("places")
    )


def _with_aligned_tokens(
    alignments: DataFrame, n_places: int, texts: DataFrame
) -> DataFrame:
    """Add the document's token at each place. Only aligned documents are tokenized again."""

    def fill(tokens: Column, alignment: Column) -> Column:
        places = alignment["places"]
        shift = alignment["shift"]
        return alignment.withField(
            "values",
            transform(places, lambda place: _casefold(get(tokens, place + shift))),
        )

    listed = alignments.groupBy("doc").agg(
        collect_list(struct("item", "shift", "places")).alias("alignments")
    )
    filled = let(
        _tokenize(), lambda tokens: transform("alignments", lambda a: fill(tokens, a))
    )
    return texts.join(broadcast_if_small(listed, n_places), "doc").select(
        "doc", inline(filled)
    )


def _find_contained_items(alignments: DataFrame, matching: MatchConfig) -> DataFrame:
    def slot(place: Column, value: Column) -> Column:
        old = get("literal", place)
        filled = struct(old.alias("old"), value.alias("new"))
        return when(_is_placeholder(get("template", place)), filled)

    pairs = array_distinct(array_compact(zip_with("places", "values", slot)))
    n_values = size(array_distinct(col("pairs.old")))
    changed = col("values") != get("literal", col("places"))
    return (
        alignments.withColumn("pairs", pairs)
        .filter(n_values >= matching.min_consistency * size("pairs"))
        .select(
            "doc", "item", "item_id", "literal", inline(arrays_zip("places", "values"))
        )
        .groupBy("doc", "item", "item_id", size("literal").alias("item_size"))
        .agg(
            size(collect_set("places")).alias("n_tokens"),
            size(collect_set(when(changed, col("places")))).alias("n_changed_slots"),
        )
        .withColumn("coverage", col("n_tokens") / col("item_size"))
        .filter(
            f"n_tokens >= {matching.min_tokens} OR coverage >= {matching.min_coverage}"
        )
        .select("doc", "item_id", "n_tokens", "coverage", "n_changed_slots")
    )
