"""Jobs on the scraped product catalog: its JSON cells as one relational table, and products
whose discount stands out in their category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.session import job_root, run_concurrently
from trueledger.sources import LayerStore, read_table

# Catalog columns that hold a JSON object; each member is an attribute.
OBJECT_CELLS = ["product_details", "amount_of_stars"]

# Catalog columns that hold a JSON array, and the fields of an element that give an attribute's
# name and value; None where the element has none, and () where it is the name itself.
ARRAY_CELLS = {
    "breadcrumbs": ("name", "url"),
    "product_specifications": ("specification_name", "specification_value"),
    "more_offers": ("offer_name", "offer_value"),
    "sizes": ("size", None),
    "delivery_options": (),
}


# A number outside quotes, with everything since the number before it.
_BARE_NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'

_STRICT_JSON = {"allowUnquotedControlChars": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_cell(cell: str) -> Column:
    """The attributes of a cell as an array of (name, value) texts; null when it is not such JSON.

    Line breaks written raw inside a text belong to it. Numbers are quoted before parsing, which
    keeps their spelling.
    """
    # As the only element of an array: text after the end of the cell's own JSON is then an error.
    text = F.concat(F.lit("["), F.regexp_replace(cell, _BARE_NUMBER, '$1"$2"'), F.lit("]"))

    def content(kind: str, opening: str) -> Column:
        found = F.from_json(text, f"array<{kind}>", _STRICT_JSON)
        return F.when(F.col(cell).rlike(rf"^\s*\{opening}") & (F.size(found) == 1), found[0])

    def attribute(name: Column, value: Column | None = None) -> Column:
        value = F.lit(None).cast("string") if value is None else value
        return F.struct(name.alias("name"), value.alias("value"))

    if cell in OBJECT_CELLS:
        return F.transform(F.map_entries(content("map<string,string>", "{")), lambda e: attribute(e["key"], e["value"]))
    fields = ARRAY_CELLS[cell]
    if not fields:
        return F.transform(content("array<string>", "["), lambda e: attribute(e))
    return F.transform(content("array<map<string,string>>", "["), lambda e: attribute(*[e[f] for f in fields if f]))


def catalog_attributes(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per attribute of each product (``product_id, cell, position, name, value``), and
    the cells that could not be read (``product_id, cell, content``)."""
    cells = [*OBJECT_CELLS, *ARRAY_CELLS]
    products = catalog.select("product_id", *cells).distinct()
    each = [F.struct(F.lit(c).alias("cell"), F.col(c).alias("content"), parsed_cell(c).alias("found")) for c in cells]
    opened = products.select("product_id", F.inline(F.array(*each)))
    attributes = opened.select("product_id", "cell", F.posexplode("found").alias("position", "attribute")).select(
        "product_id", "cell", (F.col("position") + 1).alias("position"), "attribute.name", "attribute.value"
    )
    unread = opened.filter(F.col("found").isNull() & F.col("content").rlike(r"\S"))
    return attributes, unread.select("product_id", "cell", "content")


def catalog_discount_outliers(catalog: DataFrame, points: float = 30) -> DataFrame:
    """Distinct catalog rows whose discount lies more than ``points`` percentage points from the
    median discount of their category, compared without case and outer spaces."""
    category = F.lower(F.trim("category")).alias("category")
    rows = catalog.distinct().select("product_id", "title", category, "discount")
    # Equal discounts are counted first, so a category's median is taken over few values.
    counted = rows.groupBy("category", "discount").count()
    typical = counted.groupBy(F.col("category").alias("_c")).agg(F.percentile("discount", 0.5, F.col("count")).alias("typical_discount"))
    gap = F.col("discount") - F.col("typical_discount")
    compared = rows.join(typical, F.col("category").eqNullSafe(F.col("_c"))).withColumn("gap", gap).drop("_c")
    return compared.filter(F.abs("gap") > points)


def catalog_attributes_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores the attributes and the unreadable cells, replacing the previous ones, and returns
    the attributes."""
    store = LayerStore(root or job_root(spark, "catalog_attributes", data_dir))
    attributes, unread = catalog_attributes(read_table(spark, data_dir, "catalog_products"))
    run_concurrently([
        lambda: store.write(attributes, "silver", "catalog_attributes"),
        lambda: store.write(unread, "silver", "catalog_unread_cells"),
    ])
    return store.read(spark, "silver", "catalog_attributes")


def catalog_discount_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_discount_outliers(read_table(spark, data_dir, "catalog_products"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

CATALOG_DISCOUNT_OUTLIERS_SQL = """
WITH r AS (SELECT product_id, title, lower(trim(category)) AS category, discount FROM (SELECT DISTINCT * FROM catalog_products)),
t AS (SELECT category, median(discount) AS typical_discount FROM r GROUP BY category)
SELECT product_id, title, r.category, discount, typical_discount, discount - typical_discount AS gap
FROM r JOIN t ON r.category IS NOT DISTINCT FROM t.category WHERE abs(discount - typical_discount) > 30
"""

# DuckDB reads no raw line breaks in JSON texts, so they are written as escapes first.
_LINES = "replace({0}, chr(10), '\\n')"
_OBJECTS = " UNION ALL ".join(
    f"SELECT product_id, '{c}' AS cell, unnest(json_keys({c})) AS name, {c} AS j FROM (SELECT DISTINCT product_id, {_LINES.format(c)} AS {c} FROM catalog_products)"
    for c in OBJECT_CELLS
)
_ARRAYS = " UNION ALL ".join(
    f"SELECT product_id, '{c}' AS cell, generate_subscripts(e, 1)::INT AS position, unnest(e) AS e,"
    f" {'NULL' if not f else repr(f[0])} AS n, {'NULL' if not f or not f[1] else repr(f[1])} AS v"
    f" FROM (SELECT DISTINCT product_id, {_LINES.format(c)}::JSON::JSON[] AS e FROM catalog_products)"
    for c, f in ARRAY_CELLS.items()
)
CATALOG_ATTRIBUTES_SQL = f"""
SELECT product_id, cell, row_number() OVER (PARTITION BY product_id, cell ORDER BY k)::INT AS position, name,
  json_extract_string(j, '$."' || name || '"') AS value
FROM (SELECT *, list_position(json_keys(j), name) AS k FROM ({_OBJECTS}))
UNION ALL
SELECT product_id, cell, position, CASE WHEN n IS NULL THEN e->>'$' ELSE json_extract_string(e, '$.' || n) END,
  CASE WHEN v IS NOT NULL THEN json_extract_string(e, '$.' || v) END
FROM ({_ARRAYS})
"""
