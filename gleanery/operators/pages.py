"""Extract typed rows from DataFrames of fetched pages.

Each page is parsed once, in the task that reads it. Only the extracted values reach downstream shuffles and joins.
"""

from collections.abc import Iterator, Mapping
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    nullifzero,
    posexplode,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gleanery.functions.arrays import find_first
from gleanery.functions.json_values import json_string, parse_json_strictly
from gleanery.functions.numbers import parse_digits
from gleanery.functions.urls import last_segment, get_query_parameter, resolve_url
from gleanery.operators import fields
from gleanery.operators.cleaning import with_columns_no_pushdown, quote_identifier
from gleanery.operators.fields import Field
from gleanery.operators.joins import join_dimension
from gleanery.operators.markup import ROOT, Page
from gleanery.operators.ranking import last_per_key
from gleanery.parallel import spread

PARSE_BYTES_PER_TASK = 32 << 10
PAGES_PER_BATCH = 256

JSONLD_BLOCKS = fields.every("script[type=application/ld+json]", fields.script())

# A single field for all pages, or a mapping from ``site`` values to fields of the same type.
FieldSpec = Field | Mapping[str, Field]


def extract(
    pages: DataFrame, *, whole_files: bool = False, **wanted: FieldSpec
) -> DataFrame:
    """Replace the ``html`` column with one column per field. Null HTML is treated as an empty page.

    Malformed pages never fail this step: markup is parsed on a best-effort basis and invalid UTF-8 is replaced.
    Spark cannot push filters or column pruning through it, so apply them to ``pages`` first. For unfiltered
    ``pages``, ``whole_files`` avoids shuffling the HTML when the input files already provide enough parallelism.
    """
    sites = {
        site for spec in wanted.values() if isinstance(spec, Mapping) for site in spec
    }
    readers_by_site = {site: _resolve_site_fields(site, wanted).read for site in sites}
    default_reader, extracted_type = _resolve_site_fields(None, wanted)
    arrow_type = to_arrow_type(extracted_type)
    schema = StructType(
        [field for field in pages.schema if field.name != "html"]
        + extracted_type.fields
    )
    column_names = schema.names

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, PAGES_PER_BATCH):
                chunk = batch.slice(offset, PAGES_PER_BATCH)
                texts = (
                    (html or b"").decode(errors="replace")
                    for html in chunk["html"].to_pylist()
                )
                texts_with_sites = zip(
                    texts, chunk["site"].to_pylist() if sites else repeat(None)
                )
                rows = [
                    readers_by_site.get(site, default_reader)(Page(text), ROOT)
                    for text, site in texts_with_sites
                ]
                extracted = pa.array(rows, arrow_type)
                yield pa.record_batch(
                    chunk.drop_columns("html").columns + extracted.flatten(),
                    column_names,
                )

    binary_df = pages.withColumn("html", col("html").cast("binary"))
    return spread(binary_df, PARSE_BYTES_PER_TASK, whole_files=whole_files).mapInArrow(
        parse_partition, schema
    )


def _resolve_site_fields(site: str | None, wanted: Mapping[str, FieldSpec]) -> Field:
    """Build the record field to extract from a site's pages. Fields defined only for other sites are null."""

    def resolve_field(spec: FieldSpec) -> Field:
        if isinstance(spec, Field):
            return spec
        return spec.get(site) or next(iter(spec.values()))._replace(
            read=lambda *_: None
        )

    return fields.record(**{name: resolve_field(spec) for name, spec in wanted.items()})


def extract_fetches(fetches: DataFrame, **wanted: FieldSpec) -> DataFrame:
    """Apply :func:`extract` to the fetches with non-null ``html``."""
    return extract(fetches.where("html IS NOT NULL"), **wanted)


def extract_latest(fetches: DataFrame, **wanted: FieldSpec) -> DataFrame:
    """Extract fields from each URL's latest successful fetch, ordered by ``fetched_at`` and then ``fetch_id``.

    Deduplication runs after parsing, because parsing a few superseded pages is cheaper than shuffling all the HTML.
    """
    return last_per_key(
        extract_fetches(fetches, **wanted), ["site", "url"], ["fetched_at", "fetch_id"]
    )


def join_link_targets(
    links: DataFrame,
    base_url_column: str,
    targets: DataFrame,
    url: str,
    how: str = "inner",
) -> DataFrame:
    """Resolve each ``href`` against ``base_url_column`` into the column named by ``url``, and join ``targets`` on it."""
    resolved_df = with_columns_no_pushdown(
        links, **{url: resolve_url(col(base_url_column), col("href"))}
    )
    return join_dimension(resolved_df.drop("href"), targets, url, how)


def page_fields(
    pages: DataFrame,
    wanted: Mapping[str, Field],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one record per page. Defaults apply to missing elements, but not to empty ones."""
    extracted_df = extract(pages, **wanted)
    return extracted_df.fillna(dict(defaults)) if defaults else extracted_df


def page_links(
    pages: DataFrame,
    selector: str = "a",
    prefix: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Return one row per matching link: its position, anchor text, absolute URL, last path segment and page number.

    ``prefix`` and ``suffix`` filter on the start and end of the absolute URL; they do not affect link numbering.
    """
    link_field = fields.record(
        anchor_text=fields.text(style=fields.trimmed), href=fields.attribute("", "href")
    )
    extracted_df = extract_fetches(
        pages, links=fields.every(f"{selector}[href]", link_field)
    )
    passthrough_columns = [name for name in pages.columns if name != "html"]
    links = extracted_df.select(
        *passthrough_columns, posexplode("links").alias("index", "link")
    )
    links = with_columns_no_pushdown(
        links, link_url=resolve_url(col("url"), col("link.href"))
    )
    url = col("link_url")
    if prefix is not None:
        links = links.where(url.startswith(prefix))
    if suffix is not None:
        links = links.where(url.endswith(suffix))
    return links.select(
        *passthrough_columns,
        (col("index") + 1).alias("link_no"),
        "link.anchor_text",
        url,
        last_segment(url).alias("last_segment"),
        parse_digits(get_query_parameter(url, "page"), "int", max_digits=9).alias(
            "page_no"
        ),
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per grid position covered by a table cell, with 1-based table, row and column numbers."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return (
        extract_fetches(pages, tables=fields.every("table", fields.table_grid()))
        .select(*passthrough_columns, posexplode("tables").alias("t", "rows"))
        .select(*passthrough_columns, "t", posexplode("rows").alias("r", "cells"))
        .select(*passthrough_columns, "t", "r", posexplode("cells").alias("c", "cell"))
        .where("cell IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "t + 1 AS table_no",
            "r + 1 AS row_pos",
            "c + 1 AS col_pos",
            "cell.is_header",
            "cell.text AS cell_text",
        )
    )


def table_rows(
    pages: DataFrame,
    match: str,
    headers: Mapping[str, tuple[int, str]],
    header_rows: int = 1,
) -> DataFrame:
    """Extract the data rows of each page's first table whose text contains ``match``, with spans expanded.

    ``headers`` maps each output column to a 1-based header row and a label. The first column with that label in that
    row is used. The lookup is per page, so column order may vary; if the label is missing, the values are null.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    table_field = fields.record(
        text=fields.text(style=fields.verbatim), rows=fields.table_grid(fields.trimmed)
    )
    matching_table = find_first(
        col("tables"), lambda table: table["text"].contains(match)
    )
    cell_texts = transform(matching_table["rows"], lambda cells: cells["text"])
    tables_df = with_columns_no_pushdown(
        extract_fetches(pages, tables=fields.every("table", table_field)),
        rows=cell_texts,
    )
    column_positions = [
        nullifzero(array_position(get("rows", header_row - 1), label))
        .cast("int")
        .alias(name)
        for name, (header_row, label) in headers.items()
    ]
    rows_df = tables_df.select(*passthrough_columns, *column_positions, "rows").select(
        "*", posexplode("rows").alias("index", "cells")
    )
    values = (try_element_at("cells", name).alias(name) for name in headers)
    return rows_df.where(col("index") >= header_rows).select(
        *passthrough_columns, *values
    )


def extract_jsonld_entities(
    pages: DataFrame, blocks: str, entity_type: str, properties: Mapping[str, str]
) -> DataFrame:
    """Return one row per valid JSON-LD object of ``entity_type``, with its ``block_no`` among all the page's blocks.

    ``blocks`` names a column extracted with ``JSONLD_BLOCKS``. ``properties`` maps output columns to top-level
    properties; non-string values become null. Malformed blocks are skipped.
    """
    passthrough_columns = [name for name in pages.columns if name != blocks]
    fields_ddl = ", ".join(
        f"{quote_identifier(name)}: variant"
        for name in dict.fromkeys(["@type", *properties.values()])
    )
    blocks_df = pages.select(
        *passthrough_columns, posexplode(blocks).alias("index", "block")
    )
    entities_df = with_columns_no_pushdown(
        blocks_df, entity=parse_json_strictly(col("block"), f"struct<{fields_ddl}>")
    )
    entity = col("entity")
    return entities_df.where(json_string(entity["@type"]) == entity_type).select(
        *passthrough_columns,
        (col("index") + 1).alias("block_no"),
        *(
            json_string(entity[property_name]).alias(name)
            for name, property_name in properties.items()
        ),
    )
