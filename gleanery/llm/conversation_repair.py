"""Detect structural faults in conversations and repair them with minimum-cost edits.

The input format is described in :mod:`~gleanery.llm.stretches`, and :mod:`~gleanery.llm.edit_paths` selects the edits.
Only role initials and fault codes are sent to Python workers; the text stays in the JVM.

A conversation that fits in one chunk (the ``stretch`` column) is repaired in place. A longer one is never collected
into a single row. Instead, each chunk is reduced to its shortest path between every pair of states. Ranked by audit
string, these paths become the edges of the same search one level up, recursively, until one run of chunks spans the
conversation. The selected boundary states are then propagated back down, so the result is identical to a single search
over all rows.
"""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gleanery.functions.arrays import collect_ordered
from gleanery.llm import edit_paths
from gleanery.llm.edit_paths import (
    BLANK,
    DONE,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Step,
)
from gleanery.llm.stretches import chunk_conversations
from gleanery.operators.cleaning import with_columns_no_pushdown
from gleanery.operators.joins import join_dimension
from gleanery.operators.ranking import add_running_total
from gleanery.parallel import get_full_parallelism
from gleanery.scratch import materialize

TURNS_PER_CHUNK = 128
FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULT_CODES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_CHUNK_KEY = ["conv_id", "stretch"]
_PATHS_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint>>"
_PLAN_SCHEMA = (
    "struct<cost: bigint, audit: string, edits: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per chunk (``conv_id``, ``stretch``) with its fault counts, edits and ``repaired`` turns.

    Each input row is assigned the first fault that applies: ``blank`` if its text is only whitespace, ``duplicate`` if
    the same role and text occurred earlier, or ``truncated`` if it does not end a sentence. ``gaps`` counts missing
    turn numbers, and ``illegal`` counts adjacent turns whose role initials are not ``su``, ``ua`` or ``au``.

    ``audit`` has one letter per edit: Keep, Rerole to user or assistant, Delete (required for blank and duplicate
    rows), or Insert an empty turn. The edits minimize ``cost``, with ties broken by the smallest audit in ASCII order.
    ``is_whole`` is true if the conversation has only one chunk, and ``diagnosis`` lists the turn number, role and fault
    of each input row.

    A null role or text is treated as empty, so null text is blank. Null turn numbers sort first and do not count as
    gaps, and rows with the same number are ordered by role and text. A repeated row is a duplicate. Long texts and
    conversations are processed in full. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and empty
    input returns no rows.
    """
    if turns_per_chunk < 2:
        raise ValueError("a stretch must have room for two turns")
    single_chunk, multi_chunk = chunk_conversations(turns, turns_per_chunk)
    empty_context = {"previous": F.slice("turns", 1, 0), "said_before": array()}
    boundary_columns = {"entry": lit(START), "exit": lit(DONE), "is_whole": lit(True)}
    repaired = _apply_repairs(
        _detect_faults(single_chunk.withColumns(empty_context)).withColumns(
            boundary_columns
        ),
        costs,
    )
    if multi_chunk is None:
        return repaired

    diagnosed = materialize(_detect_faults(_add_chunk_context(multi_chunk)))
    paths_udf = _make_row_udf(
        lambda initials, faults: _shortest_paths_for_rows(initials, faults, costs),
        _PATHS_SCHEMA,
        remember=True,
    )
    encoded = diagnosed.select(*_CHUNK_KEY, "initials", "faults").repartition(
        get_full_parallelism(turns.sparkSession), *_CHUNK_KEY
    )
    paths = encoded.select(*_CHUNK_KEY, paths_udf("initials", "faults").alias("paths"))
    boundary_states = _resolve_boundary_states(
        paths, diagnosed.agg(F.max("stretch")).first()[0], turns_per_chunk
    )
    return repaired.union(
        _apply_repairs(
            diagnosed.join(boundary_states, _CHUNK_KEY).withColumn(
                "is_whole", lit(False)
            ),
            costs,
        )
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
    with_sizes = repaired.select(
        *_CHUNK_KEY,
        "is_whole",
        "repaired",
        size("repaired").cast("bigint").alias("size"),
    )
    multi_chunk = add_running_total(
        with_sizes.where("NOT is_whole"), "size", ["stretch"], "reach", by=["conv_id"]
    )
    with_offsets = (
        with_sizes.where("is_whole").withColumn("reach", col("size")).union(multi_chunk)
    )
    exploded = with_offsets.select(
        "conv_id", expr("reach - size AS first"), posexplode("repaired")
    )
    return exploded.selectExpr("conv_id", "first + pos AS turn", "col.role", "col.text")


def build_edit_log(repaired: DataFrame) -> DataFrame:
    """Return one row per edit, so that each repair can be traced back to the input rows it affects.

    ``stretch`` and ``step`` order the edits within a conversation, and ``edit`` is the audit letter. ``turn``, ``role``
    and ``fault`` describe the input row; all three are null for an insertion, and ``fault`` is null for a valid row.
    ``new_role`` is the role after the edit, or null for a deletion. This needs no shuffle and never collects a
    conversation into a single row.
    """

    def build_log_entry(edit_code: Column, step: Column) -> Column:
        def get_aligned_element(array_column: str, skipped_code: str) -> Column:
            num_skipped = regexp_count(left("audit", step), lit(skipped_code))
            return when(
                edit_code != skipped_code, get(array_column, step - num_skipped)
            )

        input_fields = (
            get_aligned_element("diagnosis", "I")[name].alias(name)
            for name in ("turn", "role", "fault")
        )
        new_role = get_aligned_element("repaired", "D")["role"].alias("new_role")
        return struct(
            step.alias("step"), edit_code.alias("edit"), *input_fields, new_role
        )

    return repaired.select(
        *_CHUNK_KEY,
        inline(transform(regexp_extract_all("audit", lit("."), 0), build_log_entry)),
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its summed ``COUNT_COLUMNS``, full ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text``, one per line. Neither the digest nor the audit can
    be produced in parts, so this is the only function in the module that holds a long conversation in a single row.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    ).alias("lines")
    chunks = repaired.select(*_CHUNK_KEY, "is_whole", *COUNT_COLUMNS, "audit", lines)
    aggregated = (
        chunks.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            array_join(collect_ordered("audit", "stretch"), "").alias("audit"),
            flatten(collect_ordered("lines", "stretch")).alias("lines"),
        )
    )
    conversations = (
        chunks.where("is_whole").select(aggregated.columns).union(aggregated)
    )
    return conversations.withColumn(
        "repaired_sha256", sha2(array_join("lines", "\n"), 256)
    ).drop("lines")


def _hash_turn(turn: Column) -> Column:
    return sha2(concat_ws(":", length(turn["role"]), turn["role"], turn["text"]), 256)


def _add_chunk_context(chunks: DataFrame) -> DataFrame:
    """Add ``previous`` (an array of the preceding turn, if any) and ``said_before`` (hashes also in earlier chunks)."""
    turn_hashes = chunks.select(
        *_CHUNK_KEY,
        explode(array_distinct(transform("turns", _hash_turn))).alias("said"),
    )
    first_seen = turn_hashes.groupBy("conv_id", "said").agg(
        F.min("stretch").alias("first"), count("*").alias("stretches")
    )
    duplicates = join_dimension(
        turn_hashes, first_seen.where("stretches > 1"), ["conv_id", "said"], "inner"
    ).where("stretch > first")
    duplicates_by_chunk = duplicates.groupBy(_CHUNK_KEY).agg(
        collect_list("said").alias("said_before")
    )
    last_turn = array(element_at("turns", -1).withField("text", lit(""))).alias(
        "previous"
    )
    previous_turns = chunks.select("conv_id", expr("stretch + 1 AS stretch"), last_turn)
    joined = chunks.join(previous_turns, _CHUNK_KEY, "left").join(
        duplicates_by_chunk, _CHUNK_KEY, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("previous", "said_before")}
    )


def _detect_faults(chunks: DataFrame) -> DataFrame:
    """Add the ``gaps`` and ``illegal`` counts, and the ``initials`` and ``faults`` strings (one character per turn)."""

    def get_fault_code(turn: Column, index: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(_WHITE_SPACE)), lit(1))
        num_preceding = size("said_before") + index
        return (
            when(~turn["text"].rlike(f"[^{_WHITE_SPACE}]"), BLANK)
            .when(
                array_position("said", col("said")[num_preceding]) <= num_preceding,
                DUPLICATE,
            )
            .when(last_char.isin(*_SENTENCE_ENDS), SOUND)
            .otherwise(TRUNCATED)
        )

    def get_role_initial(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        return when(initial != "", initial).otherwise(" ")

    def sum_over_adjacent_turns(
        pair_func: Callable[[Column, Column], Column],
    ) -> Column:
        turns = concat("previous", "turns")
        values = zip_with(
            F.slice(turns, 1, size(turns) - 1),
            F.slice(turns, 2, size(turns)),
            pair_func,
        )
        return aggregate(
            values, lit(0).cast("bigint"), lambda acc, x: acc + greatest(x, lit(0))
        )

    def is_illegal_pair(previous: Column, current: Column) -> Column:
        return (
            ~concat(get_role_initial(previous), get_role_initial(current)).isin(
                *_VALID_ROLE_PAIRS
            )
        ).cast("int")

    return with_columns_no_pushdown(
        chunks, said=concat("said_before", transform("turns", _hash_turn))
    ).select(
        *_CHUNK_KEY,
        "turns",
        sum_over_adjacent_turns(
            lambda previous, current: current["turn"] - previous["turn"] - 1
        ).alias("gaps"),
        sum_over_adjacent_turns(is_illegal_pair).alias("illegal"),
        array_join(transform("turns", get_role_initial), "").alias("initials"),
        array_join(transform("turns", get_fault_code), "").alias("faults"),
    )


def _resolve_boundary_states(
    paths: DataFrame, max_chunk_index: int, run_length: int
) -> DataFrame:
    """Return each chunk's ``entry`` and ``exit`` states on the shortest path through its conversation."""
    if max_chunk_index == 0:
        return paths.select(
            *_CHUNK_KEY, lit(START).alias("entry"), lit(DONE).alias("exit")
        )
    by_run = paths.groupBy("conv_id", expr(f"stretch div {run_length:d} AS run"))
    runs = materialize(
        by_run.agg(collect_ordered("paths", "stretch")).toDF(*_CHUNK_KEY, "layers")
    )
    run_paths = runs.select(
        *_CHUNK_KEY,
        _make_row_udf(_shortest_paths_for_run, _PATHS_SCHEMA)("layers").alias("paths"),
    )
    run_states = _resolve_boundary_states(
        run_paths, max_chunk_index // run_length, run_length
    )
    selected_paths = posexplode(
        _make_row_udf(_choose_paths, _PATHS_SCHEMA)("layers", "entry", "exit")
    )
    chunk_states = runs.join(run_states, _CHUNK_KEY).select(*_CHUNK_KEY, selected_paths)
    return chunk_states.selectExpr(
        "conv_id", f"stretch * {run_length:d} + pos AS stretch", "col.entry", "col.exit"
    )


def _apply_repairs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_edits(initials: str, faults: str, entry: int, exit: int) -> tuple:
        path = edit_paths.find_shortest_path(
            _build_row_layers(initials, faults, costs), entry, exit, costs
        )
        return (
            path.cost,
            path.digits.decode(),
            list(edit_paths.replay_edits(path.digits.decode(), initials, entry)),
        )

    def apply_edit(edit: Column) -> Column:
        turn = get("turns", edit["row"])
        role = coalesce(edit["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def build_diagnosis(turn: Column, index: Column) -> Column:
        fault_code = substring("faults", index + 1, 1)
        fault = coalesce(
            *(when(fault_code == code, name) for name, code in FAULT_CODES.items())
        )
        return struct(
            turn["turn"].alias("turn"), turn["role"].alias("role"), fault.alias("fault")
        )

    planned = chunks.withColumn(
        "plan",
        _make_row_udf(plan_edits, _PLAN_SCHEMA, remember=True)(
            "initials", "faults", "entry", "exit"
        ),
    )
    fault_counts = (
        regexp_count("faults", lit(code)).cast("bigint").alias(name)
        for name, code in FAULT_CODES.items()
    )
    turn_arrays = transform("plan.edits", apply_edit).alias("repaired"), transform(
        "turns", build_diagnosis
    ).alias("diagnosis")
    return planned.select(
        *_CHUNK_KEY,
        "is_whole",
        "gaps",
        *fault_counts,
        "illegal",
        "plan.cost",
        "plan.audit",
        *turn_arrays,
    )


def _make_row_udf(
    func: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` in an Arrow UDF. If ``remember`` is set, results are memoized within each batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        compute = cache(func) if remember else func
        return pa.array(
            list(map(compute, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(process_batch, spark_type)


def _build_row_layers(initials: str, faults: str, costs: EditCosts) -> list[list[Step]]:
    steps = {
        row: edit_paths.build_row_steps(*row, costs)
        for row in set(zip(initials, faults))
    }
    return [steps[row] for row in zip(initials, faults)]


def _shortest_paths_for_rows(
    initials: str, faults: str, costs: EditCosts
) -> list[tuple]:
    layers = _build_row_layers(initials, faults, costs)
    paths = []
    for entry in range(DONE):
        partial_paths = list(edit_paths.find_shortest_paths(layers, entry).values())
        paths += [
            *partial_paths,
            edit_paths.find_shortest_path([partial_paths], entry, DONE, costs),
        ]
    return _sort_by_audit(paths)


def _build_ranked_layers(run: list[list[dict]]) -> list[list[Step]]:
    """Build one layer per chunk, encoding each path by its rank, which sorts like its audit but takes only one byte."""
    return [
        [Step(**path, digits=bytes([rank])) for rank, path in enumerate(paths, 1)]
        for paths in run
    ]


def _shortest_paths_for_run(run: list[list[dict]]) -> list[tuple]:
    layers = _build_ranked_layers(run)
    return _sort_by_audit(
        [
            path
            for entry in range(DONE)
            for path in edit_paths.find_shortest_paths(layers, entry).values()
        ]
    )


def _choose_paths(run: list[list[dict]], entry: int, exit: int) -> list[dict]:
    ranks = edit_paths.find_shortest_paths(_build_ranked_layers(run), entry)[
        exit
    ].digits
    return [paths[rank - 1] for paths, rank in zip(run, ranks)]


def _sort_by_audit(paths: list[Step]) -> list[tuple]:
    return [
        (path.entry, path.exit, path.cost)
        for path in sorted(paths, key=lambda path: path.digits)
    ]
