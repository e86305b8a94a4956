"""Line deduplication using a log-template tree, based on Drain (He et al., 2017).

Each line is routed to a leaf of a fixed-depth tree, first by token count, then by leading tokens.
Within a leaf, the positions at which similar lines differ become variable fields. Lines whose
template recurs across documents are dropped. Unlike Drain, which merges lines incrementally, fields
are derived from token counts over the whole leaf, so the result is independent of input order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labelloop.functions.expressions import let
from labelloop.llm.documents import WORD, doc_id, doc_key, materialize, text, words
from labelloop.scratch import ScratchTable

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template mining and line removal.

    The first ``depth`` tokens select the leaf. At least a ``similarity`` fraction of the remaining
    tokens must be constant. A template is recurring if it appears in at least ``min_documents``
    documents. Its lines are dropped from all of them, except the document with the lowest id when
    ``keep_first`` is set.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    keep_first: bool = False

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(f"unusable settings: {self}")


class RecurringLines:
    """Detects and removes lines whose template recurs across documents.

    Lines are split on line feeds and have no length limit. Blank lines are always kept. Document
    frequency is counted by id, so a line repeated within a document or in duplicate rows counts
    once. For null ids, each distinct text counts as one document. Other columns are ignored.
    """

    def __init__(self, docs: DataFrame, config: TemplateConfig = TemplateConfig()):
        self._tree = config
        self._docs = docs.select(doc_id(), doc_key(), "text")
        with materialize(self._parse(), "lines") as lines, self._generalise(
            lines
        ) as templates:
            templated = lines.join(templates, "variant", "left").selectExpr(
                "doc", "line_no", "coalesce(template, variant) AS template", "fields"
            )
            self._lines = materialize(templated, "templated-lines").rows
        recurring = (
            self._lines.select("template", "doc.rank")
            .distinct()
            .groupBy("template")
            .agg(count("*").alias("n_documents"), F.min("rank").alias("first_rank"))
            .filter(col("n_documents") >= config.min_documents)
        )
        self._recurring = materialize(recurring, "recurring-templates").rows

    def drop(self) -> DataFrame:
        """Remove recurring lines from each document.

        Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and the zero-based
        ``dropped_lines`` for each row. A null text stays null and has no lines; a text with every
        line dropped becomes empty. Duplicate rows get identical results, null ids are preserved,
        and empty input returns no rows.
        """
        to_drop = self._lines.join(self._recurring, "template")
        if self._tree.keep_first:
            to_drop = to_drop.filter("doc.rank > first_rank")
        by_doc = to_drop.groupBy("doc").agg(
            sort_array(collect_set("line_no")).alias("doomed")
        )
        dropped = coalesce("doomed", array().cast("array<int>"))
        lines = col("lines")
        retained = array_except(sequence(lit(0), array_size(lines) - 1), dropped)
        return (
            self._docs.join(by_doc, "doc", "left")
            .withColumn("lines", split("text", "\n"))
            .select(
                "doc_id",
                array_join(transform(retained, lambda i: lines[i]), "\n").alias("text"),
                coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
                dropped.alias("dropped_lines"),
            )
        )

    def templates(self) -> DataFrame:
        """Return each recurring ``template`` (``<*>`` marks variables) and its ``n_documents``."""
        examples = (
            self._lines.join(self._recurring, "template")
            .filter("doc.rank = first_rank")
            .dropDuplicates(["template"])
            .select("doc", "line_no", "fields", "n_documents")
        )
        masked_tokens = transform(
            "tokens",
            lambda token, i: when(array_contains("fields", i), WILDCARD).otherwise(
                token
            ),
        )
        return self._with_tokens(examples).select(
            array_join(masked_tokens, " ").alias("template"), "n_documents"
        )

    def _parse(self) -> DataFrame:
        """Compute each non-blank line's ``leaf`` key and ``variant`` (a hash of all its tokens)."""
        leaf_path = [size("tokens"), F.slice("tokens", 1, self._tree.depth)]
        return (
            self._docs.select(
                "doc", posexplode(split(text(), "\n")).alias("line_no", "line")
            )
            .filter(col("line").rlike(WORD))
            .select("doc", "line_no", _tokenize_line(col("line")).alias("tokens"))
            .withColumns({"leaf": xxhash64(*leaf_path), "variant": xxhash64("tokens")})
            .drop("tokens")
        )

    def _with_tokens(self, lines: DataFrame) -> DataFrame:
        """Add a ``tokens`` column by looking up each line by ``doc`` and ``line_no``."""
        line_refs = lines.groupBy("doc").agg(collect_list(struct("*")).alias("wanted"))

        def add_line_text(all_lines: Column) -> Column:
            return transform(
                "wanted", lambda ref: ref.withField("line", all_lines[ref["line_no"]])
            )

        return (
            self._docs.dropDuplicates(["doc"])
            .join(line_refs, "doc")
            .select(inline(let(split("text", "\n"), add_line_text)))
            .select(*lines.columns, _tokenize_line(col("line")).alias("tokens"))
        )

    def _generalise(self, lines: DataFrame) -> ScratchTable:
        """Build a table mapping similar variants to their ``template`` and variable ``fields``.

        Duplicate lines count as one variant. A leaf is processed only if it has multiple variants
        and enough lines for a template to recur.
        """
        candidate_leaves = (
            lines.groupBy("leaf")
            .agg(
                count("*").alias("n_lines"),
                expr("min(variant) < max(variant) AS varies"),
            )
            .filter(f"varies AND n_lines >= {self._tree.min_documents}")
        )
        with materialize(candidate_leaves, "leaves") as leaves:
            distinct_variants = (
                lines.join(leaves, "leaf", "left_semi")
                .groupBy("variant")
                .agg(F.min(struct("doc", "line_no", "leaf")).alias("example"))
            )
            tokenized = self._with_tokens(
                distinct_variants.select("variant", "example.*")
            )
            table = materialize(
                tokenized.select("leaf", "variant", "tokens"), "variant-tokens"
            )
        with table as variants:
            tokens = variants.select(
                "*", posexplode("tokens").alias("place", "token")
            ).selectExpr(
                "variant",
                "size(tokens) AS size",
                "place",
                "xxhash64(leaf, place, token) AS cell",
            )
            counts = (
                tokens.groupBy("cell")
                .agg(count("*").alias("support"))
                .filter("support > 1")
            )
            with materialize(counts, "shared-tokens") as shared:
                return materialize(
                    self._templates_of(tokens.join(shared, "cell")), "templates"
                )

    def _templates_of(self, shared_tokens: DataFrame) -> DataFrame:
        """Derive each variant's template and variable fields from token support.

        Support is the number of variants in the leaf with the same token at the same position. The
        core is the ``n_core`` highest-support tokens after the prefix, which must stay constant. A
        token is variable if its support is at most half the lowest support in the core.
        """
        depth = self._tree.depth
        n_core = ceil(F.round((col("size") - depth) * self._tree.similarity, 9)).cast(
            "int"
        )
        supports = sort_array(col("shared.support"), asc=False)
        constants = let(
            get(supports, n_core - 1),
            lambda core_support: F.filter(
                "shared", lambda token: 2 * token["support"] > core_support
            ),
        )
        positions = sequence(lit(depth), col("size") - 1)
        return (
            shared_tokens.filter(col("place") >= depth)
            .groupBy("variant", "size")
            .agg(
                sort_array(collect_list(struct("place", "cell", "support"))).alias(
                    "shared"
                )
            )
            .filter(size("shared") >= n_core)
            .select("variant", "size", constants.alias("constants"))
            .select(
                "variant",
                xxhash64("constants.cell").alias("template"),
                array_except(positions, "constants.place").alias("fields"),
            )
        )


def _tokenize_line(line: Column) -> Column:
    """Split a line into tokens, masking those with digits unless they are the majority."""

    def mask_numeric(tokens: Column) -> Column:
        n_numeric = size(F.filter(tokens, lambda token: token.rlike("[0-9]")))
        masked = transform(
            tokens, lambda t: when(t.rlike("[0-9]"), WILDCARD).otherwise(t)
        )
        return when(2 * n_numeric <= size(tokens), masked).otherwise(tokens)

    return when(line.rlike("[0-9]"), let(words(line), mask_numeric)).otherwise(
        words(line)
    )
