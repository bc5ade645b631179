"""Binding sheet columns to the fields the reports need.

Headers are normalized, empty columns are set aside, and each field (role)
takes the leftmost remaining header that contains all of its terms. All of
this works on the small header table; no data row is touched except to
know which columns are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE, DENSITY_MODE, DEFAULT_DESIGN, Design
from fieldtally.functions.cells import ascii_digits_only, normalize_header

# Role name -> header terms that must all occur in the normalized header.
ROLE_TERMS = {
    "block": ["BLOCK"],
    "plot": ["PLOT"],
    "basal": ["BASAL"],
    "foliar_1": ["1ST", "FOLIAR"],
    "foliar_2": ["2ND", "FOLIAR"],
    "foliar_3": ["3RD", "FOLIAR"],
    "transect": ["TRANSECT"],
    "year": ["YEAR"],
    "date": ["DATE"],
}
# The species role prefers SPECIES and falls back to PLANT.
SPECIES_TERMS = ["SPECIES"]
SPECIES_FALLBACK_TERMS = ["PLANT"]
ROLES = ["block", "plot", "basal", "foliar_1", "foliar_2", "foliar_3", "species",
         "transect", "year", "date"]

# Checks run in order; the first that fails names the missing field.
REQUIRED_CHECKS = {
    COVER_MODE: [("block_plot", ["block", "plot"]), ("basal", ["basal"])],
    DENSITY_MODE: [("block_plot", ["block", "plot"]), ("species", ["species"]), ("counts", ["counts"])],
}


def normalize_headers(sheet_headers: DataFrame) -> DataFrame:
    """Every header cell with its normalized text (NULL stays NULL)."""
    h = sheet_headers.dropDuplicates(["sheet_id", "pos"])
    return h.select("sheet_id", "pos", "header", normalize_header(F.col("header")).alias("normalized"))


def candidate_columns(normalized: DataFrame, kept: DataFrame, sheet_ids: DataFrame) -> DataFrame:
    """Kept (sheet_id, pos), non-NULL-header columns of the given sheets, with their normalized header."""
    return (normalized.filter(F.col("header").isNotNull())
            .join(sheet_ids.select("sheet_id"), "sheet_id", "left_semi")
            .join(kept, ["sheet_id", "pos"], "left_semi")
            .select("sheet_id", "pos", "normalized"))


def _contains_all(col, terms):
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.col(col).contains(t)
    return cond


def _leftmost(terms, barred=()):
    fits = _contains_all("normalized", terms)
    for term in barred:
        fits = fits & ~F.col("normalized").contains(term)
    return F.min(F.when(fits, F.struct("pos", "normalized")))


def barred_terms(rules: DataFrame) -> dict[str, list[str]]:
    """Binding rules (role, term) as the upper-case terms that bar a header from each role.

    Rules are settings that people write, a few for each role, and become part of the expressions that bind columns.
    """
    barred: dict[str, list[str]] = {}
    for r in rules.select("role", F.upper("term").alias("term")).distinct().orderBy("role", "term").collect():
        if r.role not in ROLES or not r.term:
            raise ValueError(f"not a binding rule: {r.role!r}, {r.term!r}")
        barred.setdefault(r.role, []).append(r.term)
    return barred


def sheet_bindings(candidates: DataFrame, design: Design = DEFAULT_DESIGN,
                   barred: dict[str, list[str]] | None = None) -> DataFrame:
    """One aggregation per sheet: the leftmost match of every role, the count columns and the header list.

    Columns: sheet_id, one (pos, normalized) struct per role (NULL if
    unmatched), ``_c`` the count columns sorted by (n, pos) and ``_h`` all
    candidate headers sorted by pos. The per-sheet arrays are bounded by the
    sheet's width. A header that holds one of a role's ``barred`` terms can't
    take that role, but can take others.
    """
    barred = barred or {}
    n = F.col("normalized").try_cast("int")
    is_count = ascii_digits_only(F.col("normalized")) & n.between(1, design.count_columns)
    aggs = [_leftmost(terms, barred.get(role, ())).alias(role) for role, terms in ROLE_TERMS.items()]
    aggs.append(F.coalesce(*[_leftmost(terms, barred.get("species", ())) for terms in (SPECIES_TERMS, SPECIES_FALLBACK_TERMS)]).alias("species"))
    aggs.append(F.array_sort(F.collect_list(F.when(is_count, F.struct(n.alias("n"), "pos", "normalized")))).alias("_c"))
    aggs.append(F.array_sort(F.collect_list(F.struct("pos", "normalized"))).alias("_h"))
    return candidates.groupBy("sheet_id").agg(*aggs)


def resolve_roles(bindings: DataFrame) -> DataFrame:
    """Long form of the role matches: sheet_id, role, pos, header (normalized)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("m")) for r in ROLES]))
    return (bindings.select("sheet_id", stacked.alias("x"))
            .filter(F.col("x.m").isNotNull())
            .select("sheet_id", F.col("x.role").alias("role"), F.col("x.m.pos").alias("pos"),
                    F.col("x.m.normalized").alias("header")))


def count_columns(bindings: DataFrame) -> DataFrame:
    """Density count columns: headers of ASCII digits only with a value 1..12 ('01' counts, '1.0' does not).

    Columns: sheet_id, pos, header, n, rank (by n, then pos).
    """
    return (bindings.select("sheet_id", F.posexplode("_c").alias("i", "c"))
            .select("sheet_id", F.col("c.pos").alias("pos"), F.col("c.normalized").alias("header"),
                    F.col("c.n").alias("n"), (F.col("i") + 1).cast("int").alias("rank")))


def _missing_for(mode_col, roles_present: dict) -> F.Column:
    """Name of the first failed required check for the given mode column."""
    out = None
    for mode, checks in REQUIRED_CHECKS.items():
        expr = None
        for name, roles in checks:
            ok = F.lit(True)
            for r in roles:
                ok = ok & roles_present[r]
            expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
        out = F.when(mode_col == mode, expr) if out is None else out.when(mode_col == mode, expr)
    return out


def sheet_plan(routing: DataFrame, bindings: DataFrame) -> DataFrame:
    """One row per processed (status ok) sheet: everything needed to read its rows.

    Holds the 0-based position of every bound role (``pos_<role>``), the
    count column positions in rank order, the candidate header list, and
    ``missing``: the first required field the batch's mode lacks (NULL when
    the sheet passes) plus ``missing_other`` for the other mode.
    """
    ok = routing.filter(F.col("status") == "ok").select(
        "sheet_id", "file_id", "batch_id", "mode", "empty_hit_label")
    p = ok.join(bindings, "sheet_id", "left")
    present = {r: F.col(r).isNotNull() for r in ROLES}
    present["counts"] = F.coalesce(F.size("_c") > 0, F.lit(False))
    other = F.when(F.col("mode") == COVER_MODE, F.lit(DENSITY_MODE)) \
        .when(F.col("mode") == DENSITY_MODE, F.lit(COVER_MODE))
    return p.select(
        "sheet_id", "file_id", "batch_id", "mode", "empty_hit_label",
        *[F.col(f"{r}.pos").alias(f"pos_{r}") for r in ROLES],
        F.coalesce(F.transform("_c", lambda s: s["pos"]), F.array().cast("array<int>")).alias("count_pos"),
        F.coalesce(F.transform("_c", lambda s: s["normalized"]), F.array().cast("array<string>")).alias("count_headers"),
        F.coalesce(F.size("_c"), F.lit(0)).cast("long").alias("n_count_columns"),
        F.coalesce(F.array_join(F.transform("_h", lambda s: s["normalized"]), ", "), F.lit("")).alias("headers"),
        _missing_for(F.col("mode"), present).alias("missing"),
        other.alias("other_mode"),
        _missing_for(other, present).alias("missing_other"),
        *[F.col(r)["normalized"].alias(f"header_{r}") for r in ROLES],
    )


def required_roles(plan: DataFrame) -> DataFrame:
    """Processed sheets that lack a field their batch's mode needs."""
    return plan.filter(F.col("missing").isNotNull()).select("sheet_id", "mode", "missing", "headers")


def mode_mismatch(plan: DataFrame) -> DataFrame:
    """Sheets that fail their batch's required fields but satisfy the other mode's."""
    return plan.filter(F.col("missing").isNotNull() & F.col("other_mode").isNotNull()
                       & F.col("missing_other").isNull()) \
        .select("sheet_id", F.col("mode").alias("batch_mode"), F.col("other_mode").alias("fits_mode"))


COVER_FIELDS = [("DATA_TYPE", None), ("BLOCK", "block"), ("PLOT", "plot"), ("TRANSECT", "transect"),
                ("BASAL", "basal"), ("1ST FOLIAR", "foliar_1"), ("2ND FOLIAR", "foliar_2"),
                ("3RD FOLIAR", "foliar_3"), ("EMPTY_HIT_LABEL", None)]
DENSITY_FIELDS = [("DATA_TYPE", None), ("SOURCE_FILE", None), ("BLOCK", "block"), ("PLOT", "plot"),
                  ("TRANSECT", "transect"), ("SPECIES", "species"), ("COUNT_COLUMNS", None)]


def role_report(plan: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per processed sheet, the header matched to each expected field plus the run's settings."""
    p = plan.join(uploads.select("file_id", "file_name"), "file_id", "left")

    def rows(fields, mode):
        items = []
        for field, role in fields:
            if field == "DATA_TYPE":
                v = F.col("mode")
            elif field == "SOURCE_FILE":
                v = F.col("file_name")
            elif field == "EMPTY_HIT_LABEL":
                v = F.col("empty_hit_label")
            elif field == "COUNT_COLUMNS":
                v = F.array_join("count_headers", ", ")
            else:
                v = F.col(f"header_{role}")
            items.append(F.struct(F.lit(field).alias("f"), F.coalesce(v, F.lit("")).alias("m")))
        return p.filter(F.col("mode") == mode).select("sheet_id", F.explode(F.array(*items)).alias("x"))

    both = rows(COVER_FIELDS, COVER_MODE).unionByName(rows(DENSITY_FIELDS, DENSITY_MODE))
    return both.select("sheet_id", F.col("x.f").alias("expected_field"), F.col("x.m").alias("matched"))


def header_variants(normalized: DataFrame, chosen: DataFrame, roles: DataFrame,
                    counts: DataFrame) -> DataFrame:
    """How header wording drifts: each (normalized header, bound role) with its sheet and raw-text counts."""
    h = normalized.join(chosen.select("sheet_id"), "sheet_id", "left_semi")
    bound = roles.select("sheet_id", "pos", "role").unionByName(
        counts.select("sheet_id", "pos", F.lit("count").alias("role")))
    # A column could match several roles (e.g. a header containing BLOCK and PLOT).
    tagged = h.join(bound, ["sheet_id", "pos"], "left")
    return (tagged.groupBy("normalized", "role")
            .agg(F.countDistinct("sheet_id").alias("n_sheets"),
                 (F.countDistinct("header") + F.max(F.col("header").isNull().cast("int"))).alias("n_raw")))
