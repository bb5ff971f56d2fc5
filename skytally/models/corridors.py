"""Cluster tracks that fly the same course through the same places into air corridors.

A track is represented by its set of *cells*, each a grid cube paired with a course sector. Its
*halo* is the set of cells near those, and its *strength* is the total traffic in its cells. Each
cell elects a leader: the strongest track whose halo contains it. A track is then assigned to the
strongest of its cells' leaders whose halo covers most of the track. Partial tracks therefore
cluster with the complete tracks on their airway, and an election needs only one comparison per
cell of a track, regardless of how busy the cell is.

The election is repeated on the unmatched tracks, which finds routes that overlap busier ones. Any
track that is still unmatched is compared with every halo that could cover it, and shares a
corridor if one does.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skytally.functions.geo import (
    AXES,
    chord_to_km,
    km_to_chord,
    course_degrees,
    grid_cube_id,
    nearby_cube_ids,
    distance_km,
    current_position,
    has_valid_coordinates,
    place_of,
    squared_chord,
    to_unit_vector,
    make_vector,
)
from skytally.functions.numbers import clamp
from skytally.operators.tracks import (
    MAX_SPEED,
    collect_run_paths,
    step_speed,
    current_point,
    deduplicate_track_points,
    with_neighbours,
)
from skytally.sources.scratch import materialize_lookup_table, materialize

# A halo extends at least this far on either side of its track, and half a sector in course.
CORRIDOR_RADIUS_KM = 50.0
COURSE_SECTORS = 16

# Minimum fraction of a track's cells that must lie in another track's halo to match that track.
MIN_OVERLAP = 0.75

# Elections repeat while they match more than this fraction of their input tracks. An exhaustive
# search handles the rest.
_MIN_ELECTION_YIELD = 0.1

# Maximum number of vertices (stations) in a centre line.
NUM_STATIONS = 9


def find_air_corridors(
    flights: DataFrame, radius_km: float = CORRIDOR_RADIUS_KM
) -> DataFrame:
    """Return one row per corridor with its traffic, course, length, fit and WKT `centre_line`.

    Corridors are directional, and every airborne track belongs to exactly one. `kind` is 'shared'
    for two or more tracks, 'lone' for a track that matches no other, and 'stationary' for the
    tracks in one cube that never move, such as single points. `near_share` is the fraction of
    points within `radius_km` of the centre line, and `width_km` spans about 95% of the points.
    """
    segments = _materialize_compressed(track_pieces(flights), "track-pieces")
    start_cube_hash = xxhash64(
        grid_cube_id(to_unit_vector(col("start")), _cube_edge_length(radius_km))
    )
    path = transform("path", lambda point: point.dropFields("came_from"))
    endpoints = {name: col(name).dropFields("came_from") for name in ("start", "end")}
    pruned_segments = segments.withColumns({"path": path, **endpoints})
    members = _materialize_compressed(
        pruned_segments.join(
            _assign_leaders(segments, radius_km), "track", "left"
        ).withColumns(
            {
                "corridor": coalesce("leader", start_cube_hash),
                "moves": col("leader").isNotNull(),
            }
        ),
        "corridor-members",
    )
    kind = when(~bool_or("moves"), "stationary").when(count("*") > 1, "shared")
    traffic = (
        members.filter(col("first_seen") == col("run_start"))
        .groupBy("corridor")
        .agg(
            kind.otherwise("lone").alias("kind"),
            count("*").alias("tracks"),
            count_distinct("icao24").alias("aircraft"),
        )
    )

    line = transform("line", place_of)
    leg_lengths = zip_with(line, F.slice(line, 2, NUM_STATIONS), distance_km)
    vertices = transform(
        line,
        lambda vertex: format_string(
            "%.4f %.4f", vertex["longitude"], vertex["latitude"]
        ),
    )
    is_line = size("line") > 1
    geometry_type = when(is_line, "LINESTRING").otherwise("POINT")
    return traffic.join(_compute_centre_lines(members, radius_km), "corridor").select(
        format_string("%016x", "corridor").alias("corridor"),
        "kind",
        "tracks",
        "aircraft",
        "points",
        when(is_line, course_degrees(line[0], element_at(line, -1))).alias(
            "course_degrees"
        ),
        aggregate(array_compact(leg_lengths), lit(0.0), lambda acc, km: acc + km).alias(
            "length_km"
        ),
        "width_km",
        "near_share",
        format_string("%s (%s)", geometry_type, array_join(vertices, ", ")).alias(
            "centre_line"
        ),
    )


def track_pieces(flights: DataFrame) -> DataFrame:
    """Return airborne tracks as segments of at most one day, each with its `track` id.

    A position jump faster than `MAX_SPEED` starts a new track.
    """
    prev_point = col("previous")
    next_point = col("next")
    connects_to_prev = ~prev_point["on_ground"] & (
        step_speed(prev_point, current_point()) <= MAX_SPEED
    )
    connects_to_next = ~next_point["on_ground"] & (
        step_speed(current_point(), next_point) <= MAX_SPEED
    )

    valid_points = flights.filter(
        has_valid_coordinates() & col("on_ground").isNotNull()
    )
    points = with_neighbours(
        deduplicate_track_points(valid_points, "on_ground", "latitude", "longitude")
    )
    airborne = points.filter(~col("on_ground"))
    came_from = when(connects_to_prev, prev_point).alias("came_from")
    segments = collect_run_paths(
        airborne,
        ~connects_to_prev.eqNullSafe(True),
        ~connects_to_next.eqNullSafe(True),
        came_from,
    )
    return segments.withColumn("track", xxhash64("icao24", "run_start"))


def _cube_edge_length(radius_km: float) -> float:
    return 2.01 * km_to_chord(radius_km)


def _materialize_compressed(df: DataFrame, label: str) -> DataFrame:
    """Materialize with zstd, which pays off because point and cell arrays recur along an airway."""
    return materialize(df, label, compression="zstd")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` with `keys_df` on `key`. `df` is only shuffled if there are many keys."""
    return df.join(
        materialize_lookup_table(keys_df.select(key).distinct(), f"chosen-{key}s"),
        key,
        "semi",
    )


def _cell_id(cube: Column, sector: Column) -> Column:
    return cube * COURSE_SECTORS + sector.cast("long") % COURSE_SECTORS


def _steps(segments: DataFrame) -> DataFrame:
    """Return the `origin` and `target` of each step with a non-zero length."""
    steps = segments.select("track", inline("path")).select(
        "track",
        struct("came_from.latitude", "came_from.longitude").alias("origin"),
        current_position().alias("target"),
    )
    return steps.filter(distance_km(col("origin"), col("target")) > 0)


def _sample_steps(steps: DataFrame, radius_km: float) -> DataFrame:
    """Sample positions along the steps, at most `radius_km` apart.

    Each row has the position (`spot`), its course `sector` and the cell that contains it (`own`).
    """
    origin, target = col("origin"), col("target")
    position = _interpolate(
        col("from"), col("to"), (col("sample") - 0.5) / col("samples")
    )
    return (
        steps.select(
            "track",
            ceil(distance_km(origin, target) / radius_km).alias("samples"),
            to_unit_vector(origin).alias("from"),
            to_unit_vector(target).alias("to"),
            (course_degrees(origin, target) * COURSE_SECTORS / 360).alias("sector"),
        )
        .withColumn("sample", explode(sequence(lit(1), "samples")))
        .withColumn("spot", position)
        .withColumn(
            "own",
            _cell_id(
                grid_cube_id(col("spot"), _cube_edge_length(radius_km)), rint("sector")
            ),
        )
    )


def _compute_footprints(segments: DataFrame, radius_km: float) -> DataFrame:
    """Return the sorted `cells` and `halo` of each moving track. The grid bounds their sizes."""
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _sample_steps(_steps(segments).repartition(num_partitions, "track"), radius_km)
        .withColumn(
            "cubes",
            nearby_cube_ids(
                col("spot"), km_to_chord(radius_km), _cube_edge_length(radius_km)
            ),
        )
        .withColumn("cube", explode("cubes"))
        .withColumn("side", explode(lit([0, 1])))
        .withColumn("cell", _cell_id(col("cube"), floor("sector") + col("side")))
        .groupBy("track", "cell")
        .agg(bool_or(col("cell") == col("own")).alias("is_own"))
        .groupBy("track")
        .agg(
            sort_array(collect_list(when(col("is_own"), col("cell")))).alias("cells"),
            sort_array(collect_list("cell")).alias("halo"),
        )
    )


def _assign_leaders(segments: DataFrame, radius_km: float) -> DataFrame:
    """Assign each moving track a `leader`. Only a track with no match remains a singleton."""
    # Strength depends only on the cells. Computing it first lets the much larger halos be joined
    # with it in the task that builds them, so they are written only once.
    samples_by_track = _sample_steps(_steps(segments), radius_km).groupBy("track")
    track_cells = _explode_cells(
        _materialize_compressed(
            samples_by_track.agg(collect_set("own").alias("cells")), "track-cells"
        )
    )
    traffic = materialize_lookup_table(
        track_cells.groupBy("cell").count(), "cell-traffic"
    )
    strengths = (
        track_cells.join(traffic, "cell")
        .groupBy("track")
        .agg(F.sum("count").alias("strength"))
    )
    footprints = _compute_footprints(segments, radius_km).join(
        strengths.hint("shuffle_hash"), "track"
    )
    tracks = _materialize_compressed(footprints, "track-footprints")

    unmatched = tracks
    input_count = tracks.count()
    matched_dfs = []
    while True:
        assignments = _elect_leaders(unmatched)
        singletons = assignments.filter("members = 1")
        matched_dfs.append(assignments.filter("members > 1"))
        unmatched = _materialize_compressed(
            _filter_by_keys(unmatched, singletons, "track"), "lone-tracks"
        )
        unmatched_count = unmatched.count()
        if (
            not unmatched_count
            or input_count - unmatched_count <= _MIN_ELECTION_YIELD * input_count
        ):
            break
        input_count = unmatched_count

    leaders = reduce(DataFrame.union, matched_dfs, singletons).select("track", "leader")
    if not unmatched_count:
        return leaders
    reassignments = _resolve_leader_links(
        _link_unmatched_tracks(unmatched, tracks, leaders)
    )
    return leaders.join(reassignments, "leader", "left").select(
        "track", coalesce("target", "leader").alias("leader")
    )


def _explode_cells(tracks: DataFrame) -> DataFrame:
    return tracks.select("track", explode("cells").alias("cell"))


def _has_min_overlap() -> Column:
    return size(array_intersect("cells", "halo")) / size("cells") >= MIN_OVERLAP


def _elect_leaders(tracks: DataFrame) -> DataFrame:
    """Return each track's `leader` in `tracks` (possibly itself) and its `members` count."""
    # Pack (strength, track) into one numeric key. A struct key would force a sort-based aggregation.
    sort_key = col("strength").cast("decimal(38, 0)") * 2**32 * 2**32 + col("track")
    tracks_by_cell = (
        tracks.withColumn("order", sort_key)
        .withColumn("cell", explode("halo"))
        .groupBy("cell")
    )
    rank = struct(
        F.max("strength").alias("strength"), max_by("track", "order").alias("track")
    )
    visited_cells = _explode_cells(tracks).select("cell").distinct()
    cell_leaders = materialize_lookup_table(
        tracks_by_cell.agg(rank.alias("rank")).join(visited_cells, "cell"),
        "cell-leaders",
    )
    leader_tracks = _filter_by_keys(tracks, cell_leaders.select("rank.track"), "track")
    halos = leader_tracks.select(col("track").alias("leader"), "halo")
    candidates = (
        _explode_cells(tracks)
        .join(cell_leaders, "cell")
        .select("track", "rank")
        .distinct()
    )
    # The arrays are far larger in memory than on disk, so they are never broadcast and are dropped
    # before the candidates are sorted by track.
    leaders = materialize(
        candidates.join(tracks.select("track", "cells").hint("merge"), "track")
        .join(halos.hint("merge"), expr("leader = rank.track"))
        .select("track", when(_has_min_overlap(), col("rank")).alias("fitting"))
        .groupBy("track")
        .agg(coalesce(F.max("fitting")["track"], "track").alias("leader")),
        "track-leaders",
    )
    cluster_sizes = leaders.groupBy("leader").agg(count("*").alias("members"))
    return materialize(leaders.join(cluster_sizes, "leader"), "track-election")


def _link_unmatched_tracks(
    unmatched: DataFrame, tracks: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Link each unmatched track's `leader` to a `target`: the leader of a track that covers it.

    Prefers tracks that are leaders, then the strongest. Candidates come from prefix filtering: a
    covering halo misses at most k of a track's cells, so probing its k + 1 rarest cells finds every
    such halo. Only the halos found this way are shuffled.
    """
    halo_cells = tracks.select("track", explode("halo").alias("cell"))
    cell_counts = (
        _filter_by_keys(halo_cells, _explode_cells(unmatched), "cell")
        .groupBy("cell")
        .count()
    )
    rarest_first = sort_array(collect_list(struct("count", "cell")))["cell"]
    max_misses = (count("*") - ceil(MIN_OVERLAP * count("*"))).cast("int")
    probes = materialize_lookup_table(
        _explode_cells(unmatched)
        .join(materialize_lookup_table(cell_counts, "cell-halos"), "cell")
        .groupBy("track")
        .agg(F.slice(rarest_first, 1, max_misses + 1).alias("cells"))
        .transform(_explode_cells),
        "rarest-cells",
    )

    nearby_tracks = _filter_by_keys(
        tracks, _filter_by_keys(halo_cells, probes, "cell"), "track"
    ).join(leaders, "track")
    rank = struct(expr("track = leader").alias("leads"), "strength", "track", "leader")
    # Deduplicate halos, keeping two tracks for each since one may be the unmatched track itself.
    representatives = F.max(rank).alias("best"), F.min(rank).alias("spare")
    halos = _materialize_compressed(
        nearby_tracks.groupBy("halo").agg(*representatives), "halos"
    )
    inverted_index = halos.select(
        explode("halo").alias("cell"), col("best.track").alias("holder")
    )
    candidates = (
        inverted_index.join(probes, "cell").select("track", "holder").distinct()
    )
    return (
        candidates.join(
            unmatched.select("track", "cells").join(leaders, "track"), "track"
        )
        .join(halos.hint("merge"), expr("holder = best.track"))
        .withColumn("other", expr("if(holder = track, spare, best)"))
        .filter(expr("other.track != track") & _has_min_overlap())
        .groupBy("leader")
        .agg(F.max("other")["leader"].alias("target"))
    )


def _resolve_leader_links(links: DataFrame) -> DataFrame:
    """Resolve each `leader` to its root `target` by pointer jumping.

    To break cycles, a leader becomes a root if its target and one of its followers both have
    smaller ids. Every cycle has such a leader, and the follower keeps it from being a singleton.
    """
    links = materialize(links, "corridor-links")
    ascending = links.filter("leader < target")
    descending = links.filter("leader > target")
    ascending_targets = ascending.select(col("target").alias("leader"))
    links = ascending.union(descending.join(ascending_targets, "leader", "anti"))
    while True:
        next_links = links.select(
            col("leader").alias("target"), col("target").alias("beyond")
        )
        hops = materialize(links.join(next_links, "target", "left"), "corridor-links")
        links = hops.select("leader", coalesce("beyond", "target").alias("target"))
        if hops.filter("beyond IS NOT NULL").isEmpty():
            return links


def _compute_centre_lines(members: DataFrame, radius_km: float) -> DataFrame:
    """Return each corridor's centre line and how closely its points fit that line.

    Stations are spaced along the leader's flight, then moved to the mean of their nearest points.
    """
    elapsed_fraction = try_divide(
        col("point.timestamp") - col("start.timestamp"),
        col("end.timestamp") - col("start.timestamp"),
    )
    station_by_time = rint(elapsed_fraction * (NUM_STATIONS - 1))
    leader_segments = _filter_by_keys(
        members.withColumn("corridor", col("track")), members, "corridor"
    )
    initial_lines = materialize_lookup_table(
        _fit_centre_line(_extract_points(leader_segments), station_by_time),
        "guide-lines",
    )
    points = _extract_points(members)
    position = col("spot")
    distances = zip_with(
        "line",
        "stations",
        lambda vertex, station_id: struct(
            squared_chord(position, vertex), station_id.alias("name")
        ),
    )
    station = when(expr("track = corridor"), station_by_time).otherwise(
        array_min(distances)["name"]
    )
    lines = _fit_centre_line(points.join(initial_lines, "corridor", "left"), station)
    lines = materialize_lookup_table(lines, "centre-lines")

    start, end = col("from"), col("to")
    squared_diff = squared_chord(position, start) - squared_chord(position, end)
    progress = 0.5 + coalesce(
        try_divide(squared_diff, 2 * squared_chord(start, end)), lit(0.0)
    )
    closest_point = _normalize_vector(
        _interpolate(start, end, clamp(col("progress"), 0, 1))
    )
    fit_metrics = (
        points.join(lines, "corridor")
        .select("*", posexplode("line").alias("leg", "from"))
        .withColumn("to", coalesce(get("line", col("leg") + 1), start))
        .withColumn("progress", progress)
        .withColumn("foot", closest_point)
        .groupBy("corridor", "track", "point.timestamp")
        .agg(chord_to_km(sqrt(F.min(squared_chord(position, col("foot"))))).alias("km"))
        .groupBy("corridor")
        .agg(
            count("*").alias("points"),
            # Two standard deviations on either side cover about 95% of the points.
            (4 * sqrt(avg(col("km") ** 2))).alias("width_km"),
            avg((col("km") <= radius_km).cast("int")).alias("near_share"),
        )
    )
    return lines.join(fit_metrics, "corridor")


def _extract_points(segments: DataFrame) -> DataFrame:
    points = segments.select(
        "corridor", "track", "start", "end", explode("path").alias("point")
    )
    return points.withColumn("spot", to_unit_vector(col("point")))


def _fit_centre_line(points: DataFrame, station: Column) -> DataFrame:
    centroid = make_vector(*(avg(col("spot")[axis]) for axis in AXES)).alias("mean")
    stations = points.groupBy("corridor", station.alias("station")).agg(centroid)
    sorted_stations = sort_array(collect_list(struct("station", "mean")))
    return stations.groupBy("corridor").agg(
        sorted_stations["mean"].alias("line"),
        sorted_stations["station"].alias("stations"),
    )


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return make_vector(
        *(start[axis] + fraction * (end[axis] - start[axis]) for axis in AXES)
    )


def _normalize_vector(vector: Column) -> Column:
    norm = sqrt(sum(vector[axis] * vector[axis] for axis in AXES))
    return make_vector(*(try_divide(vector[axis], norm) for axis in AXES))
