"""Detect duplicate suppliers by fuzzy name matching. Duplicates are reported, never merged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, min_by, nullif, struct, when

from scrubline.flag_notes import FLAG_NOTES
from scrubline.functions.names import LEGAL_FORM_TERMS, match_form
from scrubline.functions.text import quoted
from scrubline.operators.components import connected_components
from scrubline.operators.frames import with_column_evaluated_once
from scrubline.operators.joins import even_join
from scrubline.operators.similarity import similar_pairs
from scrubline.operators.spot_check import most_similar_pairs
from scrubline.sources.storage import stage
from scrubline.sources.tables import ROW_NUMBER_COL

SIMILARITY_THRESHOLD = 90


class SupplierMatcher:
    """Matches cleaned suppliers by name similarity.

    Rows with the same match form (normalized name) are represented by their first row, the ``head``. Only
    representatives are compared, so a placeholder name shared by many rows is processed as a single string.

    Args:
        threshold: minimum similarity score for a match. If None, only identical forms match.
        legal_form_terms: unaccented legal form terms to exclude from the comparison.
        tolerance: fraction of matches between different forms that may be missed in exchange for a cheaper search.
    """

    def __init__(
        self,
        suppliers: DataFrame,
        threshold: int | None = SIMILARITY_THRESHOLD,
        legal_form_terms: Sequence[str] = LEGAL_FORM_TERMS,
        tolerance: float = 0,
    ) -> None:
        self._threshold = threshold
        self._tolerance = tolerance
        # Rows with no id, or with only legal form terms in the name, get a null form and are excluded from matching.
        form = when(
            isnotnull("supplier_id"),
            nullif(match_form("supplier_name", legal_form_terms), lit("")),
        )
        self._names = stage(
            suppliers.select(
                ROW_NUMBER_COL, "supplier_id", "supplier_name", form.alias("form")
            ),
            "names",
        )

    @cached_property
    def _heads(self) -> DataFrame:
        """One row per form: its representative's row number (``head``), id and name, and the ``members`` count."""
        first_row = expr(
            f"min(struct({ROW_NUMBER_COL} AS head, supplier_id AS head_id, supplier_name AS head_name)) AS first"
        )
        forms = (
            self._names.filter("form IS NOT NULL")
            .groupBy("form")
            .agg(first_row, expr("count(*) AS members"))
        )
        return stage(forms.selectExpr("form", "first.*", "members"), "heads")

    @cached_property
    def _links(self) -> DataFrame:
        """Unique pairs of matching representatives, as ``id``, ``other_id`` and ``score``."""
        if self._threshold is None:
            return self._heads.selectExpr(
                "head AS id", "head AS other_id", "100 AS score"
            ).filter("false")
        texts = self._heads.selectExpr(
            "head AS id", "form AS text", "members AS weight"
        )
        if self._tolerance:
            return stage(
                most_similar_pairs(texts, self._threshold, self._tolerance), "links"
            )
        return stage(similar_pairs(texts, self._threshold), "links")

    @cached_property
    def _neighbours(self) -> DataFrame:
        """Each form's ``head`` with every matching representative, itself included, in the ``earlier_*`` columns."""
        symmetric_pairs = self._links.selectExpr(
            "stack(2, id, other_id, other_id, id) AS (head, earlier_row)", "score"
        )
        self_pairs = self._heads.selectExpr(
            "head", "head AS earlier_row", "100 AS score"
        )
        earlier_heads = self._heads.selectExpr(
            "head AS earlier_row",
            "head_id AS earlier_supplier_id",
            "head_name AS earlier_name",
        )
        pairs = symmetric_pairs.unionByName(self_pairs)
        neighbours = even_join(
            pairs, earlier_heads, ["earlier_row"], "inner", spread_by=["head"]
        )
        neighbours = even_join(
            neighbours,
            self._heads.drop("members"),
            ["head"],
            "inner",
            spread_by=["earlier_row"],
            census=pairs,
        )
        return stage(neighbours, "neighbours")

    def pairs(self) -> DataFrame:
        """Pair each row with every earlier representative that has an identical or similar name."""
        matches = even_join(self._names, self._neighbours, ["form"], "inner").filter(
            f"earlier_row < {ROW_NUMBER_COL}"
        )
        return matches.selectExpr(
            f"{ROW_NUMBER_COL} AS later_row",
            "earlier_row",
            "supplier_id AS later_supplier_id",
            "earlier_supplier_id",
            "score",
        )

    def suspects(self) -> DataFrame:
        """Return one row per supplier id in :meth:`pairs`, with the match from its first pair.

        Only pairs that can be an id's first are built: a row with its earliest matching representative, and pairs
        of representatives.
        """
        match_cols = ["earlier_row", "earlier_supplier_id", "earlier_name", "score"]
        earliest_matches = self._neighbours.groupBy("form").agg(
            F.min(struct(*match_cols)).alias("earliest")
        )
        member_pairs = even_join(
            self._names,
            earliest_matches.select("form", "earliest.*"),
            ["form"],
            "inner",
        ).drop("form")
        head_pairs = self._neighbours.selectExpr(
            f"head AS {ROW_NUMBER_COL}",
            "head_id AS supplier_id",
            "head_name AS supplier_name",
            *match_cols,
        )
        pairs = member_pairs.unionByName(head_pairs).filter(
            f"earlier_row < {ROW_NUMBER_COL}"
        )

        later_cols = f"supplier_id, {ROW_NUMBER_COL}, supplier_name"
        earlier_cols = "earlier_supplier_id, earlier_row, earlier_name"
        symmetric_pairs = pairs.selectExpr(
            f"struct({ROW_NUMBER_COL}, earlier_row) AS pair", "*"
        ).selectExpr(
            "pair",
            f"stack(2, 1, {later_cols}, {earlier_cols}, 2, {earlier_cols}, {later_cols}) "
            f"AS (side, {later_cols}, other_supplier_id, other_row, other_name)",
            "score",
        )
        detail_cols = [
            ROW_NUMBER_COL,
            "supplier_name",
            "other_row",
            "other_supplier_id",
            "other_name",
            "score",
        ]
        first_matches = symmetric_pairs.groupBy("supplier_id").agg(
            min_by(struct(*detail_cols), struct("pair", "side")).alias("first")
        )
        return first_matches.select("supplier_id", "first.*")

    def flags(self, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return :meth:`suspects` as ``FUZZY_DUPLICATE`` flags, passing through any ``extra_cols``."""
        note_template = quoted(
            f"{FLAG_NOTES['FUZZY_DUPLICATE']} %s, %s (similarity %d)"
        )
        return self.suspects().selectExpr(
            ROW_NUMBER_COL,
            "supplier_id AS row_id",
            "'FUZZY_DUPLICATE' AS flag_type",
            "'supplier_name' AS field",
            "supplier_name AS value",
            f"format_string({note_template}, other_supplier_id, other_name, score) AS note",
            *extra_cols,
        )

    def clusters(self) -> DataFrame:
        """Cluster rows by transitive name matches, adding the first row's number, id and name and the cluster size."""
        components = connected_components(self._links.select("id", "other_id")).toDF(
            "head", "master_row"
        )
        forms = self._heads.join(components, "head", "left").selectExpr(
            "form",
            "members",
            "ifnull(master_row, head) AS master_row",
            "struct(head, head_id, head_name) AS own",
        )
        masters = forms.groupBy("master_row").agg(
            F.min("own").alias("master"), F.sum("members").alias("size")
        )
        form_clusters = even_join(
            forms.select("form", "master_row"),
            stage(masters, "masters"),
            ["master_row"],
            spread_by=["form"],
        )
        return even_join(
            self._names, stage(form_clusters, "clusters"), ["form"]
        ).selectExpr(
            ROW_NUMBER_COL,
            "supplier_id",
            f"ifnull(master_row, {ROW_NUMBER_COL}) AS master_row",
            "ifnull(master.head_id, supplier_id) AS master_supplier_id",
            "ifnull(master.head_name, supplier_name) AS master_name",
            "ifnull(size, 1) AS cluster_size",
        )


def find_same_name_groups(suppliers: DataFrame) -> DataFrame:
    """Return match forms shared by at least two cleaned suppliers, with their counts and first row."""
    normalized = with_column_evaluated_once(
        suppliers, "match_form", match_form("supplier_name")
    ).filter("match_form <> ''")
    first_row_sql = f"struct({ROW_NUMBER_COL} AS first_row, supplier_id AS first_supplier_id, supplier_name AS first_name)"
    groups = normalized.groupBy("match_form").agg(
        expr("count(*) AS member_rows"),
        expr("count(DISTINCT supplier_id) AS distinct_ids"),
        expr(f"min({first_row_sql}) AS first"),
    )
    return groups.filter("member_rows > 1").select(
        "match_form", "member_rows", "distinct_ids", "first.*"
    )
