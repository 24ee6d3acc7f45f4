"""Frames: one full grid map per time, stored as a row-major array of doubles.

Element ``row * n_lon + col`` holds the cell at latitude ``lat_min + row * lat_step`` and
longitude ``lon_min + col * lon_step``.  Frames are built from sparse clean cells with a
single shuffle by time, and every per-frame operation afterwards is local to its row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.grid import grid_index, index_lat, index_lon, on_grid
from gridcast.functions.series import forward_fill, numbered, runs_of
from gridcast.functions.time import add_minutes, slot_index, slot_spine, ts_lit
from gridcast.session import materialize
from gridcast.sources.tables import join_dealt, parts_of
from gridcast.specs import DEFAULT_GRID, DEFAULT_TIME, GridSpec, TimeSpec


def _dense(sparse: str, n: int, fill: float | None) -> Column:
    """Expand a sorted array of (idx, value) structs into a dense array of `n` elements.

    Gaps between consecutive indices become runs of `fill`, so the work is linear in the
    frame size (a map lookup per element would be quadratic).
    """
    f = "CAST(NULL AS DOUBLE)" if fill is None else f"CAST({float(fill)!r} AS DOUBLE)"
    return F.expr(
        f"""concat(
              flatten(transform({sparse}, (x, j) -> concat(
                  array_repeat({f}, x.idx - IF(j = 0, 0, {sparse}[j - 1].idx + 1)),
                  array(x.value)))),
              array_repeat({f}, {n} - IF(size({sparse}) = 0, 0, {sparse}[size({sparse}) - 1].idx + 1)))"""
    )


def cells_to_frames(cells: DataFrame, grid: GridSpec = DEFAULT_GRID, fill: float | None = None) -> DataFrame:
    """One frame per distinct ``ts`` of `cells` (ts, lat, lon, value).

    Cells off the grid nodes are ignored; cells with no non-null value hold `fill`.
    Adds ``n_cells``, the number of non-null elements taken from the cells.
    """
    keep = on_grid(F.col("lat"), F.col("lon"), grid) & F.col("value").isNotNull()
    entry = F.when(keep, F.struct(grid_index(F.col("lat"), F.col("lon"), grid).alias("idx"), F.col("value")))
    g = cells.groupBy("ts").agg(F.array_sort(F.collect_list(entry)).alias("_s"))
    return g.select("ts", _dense("_s", grid.n_cells, fill).alias("values"), F.size("_s").cast("int").alias("n_cells"))


def obs_frames(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Full grid maps of the clean cells, unobserved elements null."""
    return cells_to_frames(cells, grid, None)


def frames_to_cells(frames: DataFrame, grid: GridSpec = DEFAULT_GRID, keep=("ts",)) -> DataFrame:
    """Unpivot frames back to (keep..., idx, lat, lon, value) rows: the inverse of cells_to_frames."""
    e = frames.select(*keep, F.posexplode("values").alias("idx", "value"))
    return e.select(
        *keep,
        F.col("idx").cast("int").alias("idx"),
        index_lat(F.col("idx"), grid).alias("lat"),
        index_lon(F.col("idx"), grid).alias("lon"),
        "value",
    )


def frame_catalog(cells: DataFrame, time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Every slot from 00:00 of the first day holding a clean cell through the end of the last.

    ``present`` when some clean cell has the slot's time; ``n_cells`` counts its non-null
    values.  The spine is exploded per day, so its size follows the span, not the data.
    """
    per_ts = cells.groupBy("ts").agg(F.count("value").cast("int").alias("n_cells"))
    bounds = cells.agg(F.min("ts").alias("_a"), F.max("ts").alias("_b")).select(
        F.to_timestamp(F.to_date("_a")).alias("_start"),
        add_minutes(F.to_timestamp(F.to_date("_b")), 1440 - time.slot_minutes).alias("_end"),
    )
    spine = slot_spine(bounds, "_start", "_end", time.slot_minutes).select("ts")
    cat = spine.join(per_ts, "ts", "left")
    return cat.select(
        "ts",
        F.to_date("ts").alias("day"),
        F.col("n_cells").isNotNull().alias("present"),
        F.coalesce("n_cells", F.lit(0)).cast("int").alias("n_cells"),
    )


def fill_sources(catalog: DataFrame, time: TimeSpec = DEFAULT_TIME, lookahead: int = 3) -> DataFrame:
    """For each slot, the observed slot whose frame it holds (``source_ts``), or none.

    An observed slot is its own source.  A missing slot takes the latest earlier observed
    slot however far back, so fills chain; before the first observed slot, a slot takes the
    first observed one when it lies at most `lookahead` slots later.  Works on timestamps
    only, never on frame payloads.
    """
    c = catalog.withColumn("_seen", F.when(F.col("present"), F.col("ts")))
    c = forward_fill(c, ["_seen"], "ts", "day")
    first = catalog.where("present").agg(F.min("ts")).scalar()
    ahead = F.unix_seconds(first) - F.unix_seconds(F.col("ts"))
    lead_in = F.when((ahead >= 0) & (ahead <= lookahead * time.slot_minutes * 60), first)
    return c.select("ts", "day", "present", F.coalesce(F.col("_seen"), lead_in).alias("source_ts"))


def slot_sources(cells: DataFrame, time: TimeSpec = DEFAULT_TIME, lookahead: int = 3) -> DataFrame:
    """(ts, source_ts) of every slot that holds a frame after gap filling."""
    filled = fill_sources(frame_catalog(cells, time), time, lookahead)
    return filled.where(F.col("source_ts").isNotNull()).select("ts", "source_ts")


def with_filled_value(rows: DataFrame, cells: DataFrame, sources: DataFrame, name: str, lag_hours: int = 0, parts: int | None = None) -> DataFrame:
    """Add to `rows` (valid_ts, lat, lon) the value that the gap-filled series holds there
    `lag_hours` earlier: -1 for an unobserved cell, null where no slot has a frame.

    Only cells are joined, never whole frames.  `sources` has one row per slot, some 100,000 a
    year, and is sent to all tasks."""
    at = F.timestamp_seconds(F.unix_seconds("ts") + lag_hours * 3600)
    slots = sources.select(at.alias("valid_ts"), F.col("source_ts").alias("_source"))
    seen = cells.where(F.col("value").isNotNull()).select(F.col("ts").alias("_source"), "lat", "lon", F.col("value").alias("_seen"))
    found = join_dealt(rows.join(F.broadcast(slots), "valid_ts", "left"), seen, ["_source", "lat", "lon"], "left", parts or parts_of(rows))
    value = F.when(F.col("_source").isNotNull(), F.coalesce("_seen", F.lit(-1.0)))
    return found.withColumn(name, value).drop("_source", "_seen")


def prepare_frames(
    cells: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    time: TimeSpec = DEFAULT_TIME,
    lookahead: int = 3,
    catalog: DataFrame | None = None,
    chunk_slots: int = 288,
) -> DataFrame:
    """A gap-free frame series: observed frames with missing cells set to -1, and every
    missing slot holding a copy of the frame chosen by :func:`fill_sources`.

    The slot-to-source mapping is a small table (one row per slot); the join against the
    frames lets adaptive execution broadcast it, so frame payloads are not shuffled again.
    A frame that fills a long gap would make one task emit every copy of it, so the slots
    a source serves are cut into chunks of `chunk_slots` by their distance from it, and
    such a hot frame is copied once per further chunk, the copies hashed across tasks.
    """
    frames = cells_to_frames(cells, grid, -1.0).select(F.col("ts").alias("source_ts"), "values")
    cat = catalog if catalog is not None else frame_catalog(cells, time)
    span = chunk_slots * time.slot_minutes * 60
    # one row per slot, read twice below: stored once rather than derived twice
    mapping = materialize(
        fill_sources(cat, time, lookahead)
        .where(F.col("source_ts").isNotNull())
        .select(
            "ts",
            "source_ts",
            F.floor(F.abs(F.unix_seconds("ts") - F.unix_seconds("source_ts")) / span).cast("int").alias("_chunk"),
        )
    )
    hot = mapping.groupBy("source_ts").agg(F.max("_chunk").alias("_last")).where(F.col("_last") > 0)
    copies = (
        frames.join(hot, "source_ts")
        .select("source_ts", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("_chunk"), "values")
        .repartition("source_ts", "_chunk")
    )
    payloads = frames.withColumn("_chunk", F.lit(0)).unionByName(copies)
    out = mapping.join(payloads, ["source_ts", "_chunk"])
    return out.select(
        "ts", "source_ts", (F.col("source_ts") != F.col("ts")).alias("filled"), "values"
    )


def missing_frames(catalog: DataFrame, time: TimeSpec = DEFAULT_TIME) -> DataFrame:
    """Maximal runs of consecutive missing slots: gap_start, gap_end, n_slots."""
    miss = catalog.where(~F.col("present")).select(
        "ts", "day", slot_index(F.col("ts"), time.slot_minutes).alias("_k")
    )
    runs = runs_of(miss, "_k", "day")
    return runs.groupBy("run_start").agg(
        F.min("ts").alias("gap_start"), F.max("ts").alias("gap_end"), F.count("*").cast("int").alias("n_slots")
    ).drop("run_start")


def frame_gap_fill_audit(catalog: DataFrame, time: TimeSpec = DEFAULT_TIME, reach: int = 3, long_gap: int = 12) -> DataFrame:
    """Per filled slot: its source, the distance to it and the length of the gap around it.

    ``chained`` means that the source lies more than `reach` slots away, so the copy came
    through other filled slots; ``long_chain`` that this happened in a gap of more than
    `long_gap` slots."""
    missing = catalog.where(~F.col("present")).select("ts", "day", slot_index(F.col("ts"), time.slot_minutes).alias("_k"))
    runs = runs_of(missing, "_k", "day").select("ts", "run_start")
    sizes = runs.groupBy("run_start").agg(F.count("*").cast("int").alias("gap_slots"))
    sources = fill_sources(catalog, time, reach).where(~F.col("present") & F.col("source_ts").isNotNull())
    away = F.abs(F.unix_seconds("ts") - F.unix_seconds("source_ts")) / 60
    audit = sources.select("ts", "source_ts", away.cast("int").alias("minutes_away")).join(runs, "ts").join(sizes, "run_start")
    chained = F.col("minutes_away") > reach * time.slot_minutes
    return audit.select(
        "ts", "source_ts", "minutes_away", "gap_slots", chained.alias("chained"), (chained & (F.col("gap_slots") > long_gap)).alias("long_chain")
    )


def missing_axes(frames: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Grid latitudes (whole rows) and longitudes (whole columns) with no value in a frame."""
    w, h = grid.n_lon, grid.n_lat
    lat_miss = F.expr(
        f"""filter(transform(sequence(0, {h - 1}), r -> named_struct('axis', 'lat',
              'coord', CAST({grid.lat_min} + r * {grid.lat_step} AS DOUBLE),
              'empty', forall(slice(values, r * {w} + 1, {w}), x -> x IS NULL))), s -> s.empty)"""
    )
    lon_miss = F.expr(
        f"""filter(transform(sequence(0, {w - 1}), c -> named_struct('axis', 'lon',
              'coord', CAST({grid.lon_min} + c * {grid.lon_step} AS DOUBLE),
              'empty', forall(sequence(0, {h - 1}), r -> values[r * {w} + c] IS NULL))), s -> s.empty)"""
    )
    e = frames.select("ts", F.explode(F.concat(lat_miss, lon_miss)).alias("m"))
    return e.select("ts", F.col("m.axis").alias("axis"), F.col("m.coord").alias("coord"))


def at_times(frames: DataFrame, times: Iterable) -> DataFrame:
    """The frames at the listed times; times without a frame are skipped."""
    return frames.where(F.col("ts").isin([ts_lit(t) for t in times]))


def numbered_frames(frames: DataFrame) -> DataFrame:
    """Frames with ``frame_no`` counting from 0 in time order; only their times are sorted."""
    times = frames.select("ts", F.to_date("ts").alias("_day"))
    numbers = numbered(times, "ts", "_day", "frame_no").select("ts", F.col("frame_no").cast("int"))
    return frames.join(numbers, "ts")


def select_snapshots(frames: DataFrame, start, end, every_hours: int = 1) -> DataFrame:
    """Frames at start + k * every hours (k >= 0) up to end, both inclusive."""
    if int(every_hours) < 1:
        raise ValueError("every must be a whole number of hours, at least 1")
    s = ts_lit(start) if not isinstance(start, Column) else start
    e = ts_lit(end) if not isinstance(end, Column) else end
    step = int(every_hours) * 3600
    on_step = F.pmod(F.unix_seconds("ts") - F.unix_seconds(s), F.lit(step)) == 0
    return frames.where((F.col("ts") >= s) & (F.col("ts") <= e) & on_step).select("ts", "values")


def scan_time_range(frames: DataFrame, start, end, pad_days: int = 10) -> DataFrame:
    """Frames with start - pad <= ts <= end + pad.  On a table written by day the same
    bounds are also put on ``day``, so whole day folders outside are never listed."""
    s = ts_lit(start) if not isinstance(start, Column) else start
    e = ts_lit(end) if not isinstance(end, Column) else end
    lo = F.timestamp_seconds(F.unix_seconds(s) - pad_days * 86400)
    hi = F.timestamp_seconds(F.unix_seconds(e) + pad_days * 86400)
    cond = (F.col("ts") >= lo) & (F.col("ts") <= hi)
    if "day" in frames.columns:
        cond = cond & (F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(hi))
    return frames.where(cond).select("ts", "values")


def value_range(frames: DataFrame) -> DataFrame:
    """Frame count, count of elements above -1 and their least and greatest value."""
    valid = F.filter("values", lambda x: x > -1)
    per = frames.select(
        F.size(valid).alias("_n"), F.array_min(valid).alias("_lo"), F.array_max(valid).alias("_hi")
    )
    return per.agg(
        F.count("*").alias("n_frames"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_values"),
        F.min("_lo").alias("min_value"),
        F.max("_hi").alias("max_value"),
    )


def reorient_frames(
    frames: DataFrame,
    transpose: bool = False,
    flip_rows: bool = False,
    flip_cols: bool = False,
    grid: GridSpec = DEFAULT_GRID,
) -> DataFrame:
    """Frames with their element order changed for tools that expect another layout.

    ``flip_rows`` reverses the latitude rows (lowest latitude last, as maps are drawn),
    ``flip_cols`` reverses the longitude columns, then ``transpose`` makes the array
    longitude-major (``n_lon`` rows of ``n_lat``).  Adds ``n_rows`` and ``n_cols`` of the
    result.  Each frame is rearranged inside its row by one array expression.
    """
    h, w = grid.n_lat, grid.n_lon
    if transpose:
        row, col, rows, cols = f"(i % {h})", f"(i div {h})", w, h
    else:
        row, col, rows, cols = f"(i div {w})", f"(i % {w})", h, w
    if flip_rows:
        row = f"({h - 1} - {row})"
    if flip_cols:
        col = f"({w - 1} - {col})"
    values = F.expr(f"transform(sequence(0, {h * w - 1}), i -> values[{row} * {w} + {col}])")
    return frames.select(
        *[c for c in frames.columns if c not in ("values", "n_rows", "n_cols")],
        values.alias("values"),
        F.lit(rows).alias("n_rows"),
        F.lit(cols).alias("n_cols"),
    )


def ordered_series(df: DataFrame, order: str, skip: int = 0, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of each series (one per distinct `by`) in `order`, without its first `skip`
    distinct times; a warm-up day of a per-frame report is dropped this way.

    The cut is found on the distinct (by, time) pairs only, one row per slot of a series,
    so no series' rows are gathered; a series with at most `skip` times keeps no rows.
    Rows with a null time are dropped when skipping.  The result is sorted by (by, order).
    """
    by = list(by)
    if skip < 0:
        raise ValueError("skip must be at least 0")
    if skip == 0:
        return df.orderBy(*by, order)
    times = df.select(*by, order).where(F.col(order).isNotNull()).distinct()
    if not by:
        first = times.orderBy(order).limit(skip)
        n, cut = first.agg(F.count("*"), F.max(order)).first()
        if n < skip:
            return df.where(F.lit(False))
        return df.where(F.col(order) > F.lit(cut)).orderBy(order)
    w = Window.partitionBy(*by).orderBy(order)
    cut = times.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == skip).select(
        *by, F.col(order).alias("_cut")
    )
    kept = df.join(cut, by, "inner")
    return kept.where(F.col(order) > F.col("_cut")).drop("_cut").orderBy(*by, order)
