"""Reference SQL for DuckDB stating what the queries return.

Each constant reads the raw drop tables registered as views under their own
names (``results``, ``races``, ...) and states what a query returns,
independently of the Spark plan. The tests run both and compare.

Shared fragments below define the processed and presentation tables after
every drop; DuckDB's ``||`` yields NULL when either name part is NULL, like
Spark's ``concat``.
"""

# Processed results after all drops: one row per drop, race and driver
# (highest result id), then the latest drop per (result id, race).
PROCESSED_RESULTS = """
prepared AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, number, grid, position,
           positionText AS position_text, positionOrder AS position_order, points,
           laps, time, milliseconds, fastestLap AS fastest_lap, rank,
           fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
           file_date,
           row_number() OVER (PARTITION BY file_date, raceId, driverId
                              ORDER BY resultId DESC) AS rn
    FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL)
  WHERE rn = 1),
processed_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id, race_id
                                 ORDER BY file_date DESC) AS rn
    FROM prepared)
  WHERE rn = 1)
"""

LAST_RACES = """
last_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name
  FROM races WHERE file_date = (SELECT max(file_date) FROM races))
"""

PROCESSED_LAP_TIMES = """
processed_lap_times AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds,
           file_date,
           row_number() OVER (PARTITION BY raceId, driverId, lap
                              ORDER BY file_date DESC) AS rn
    FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1)
"""

PROCESSED_PIT_STOPS = """
processed_pit_stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration,
           milliseconds, file_date,
           row_number() OVER (PARTITION BY raceId, driverId, stop
                              ORDER BY file_date DESC) AS rn
    FROM pit_stops
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1)
"""

PROCESSED_QUALIFYING = """
processed_qualifying AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, number, position, q1, q2, q3, file_date,
           row_number() OVER (PARTITION BY qualifyId, raceId
                              ORDER BY file_date DESC) AS rn
    FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL)
  WHERE rn = 1)
"""

# Race results after all drops (without the audit timestamp and race_date).
RACE_RESULTS = PROCESSED_RESULTS + """,
rr_rows AS (
  SELECT p.race_id, ra.year AS race_year, ra.name AS race_name,
         c.Location.locality AS circuit_location,
         d.name.forename || d.name.surname AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS constructor_name, p.grid,
         p.fastest_lap, p.time AS race_time, p.points, p.position, p.file_date,
         p.result_id
  FROM prepared p
  JOIN races ra ON ra.raceId = p.race_id AND ra.file_date = p.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = p.file_date
  JOIN drivers d ON d.driverId = p.driver_id AND d.file_date = p.file_date
  JOIN constructors k ON k.constructorId = p.constructor_id AND k.file_date = p.file_date),
rr_drop AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, driver_name, race_id
                                 ORDER BY result_id DESC) AS rn
    FROM rr_rows)
  WHERE rn = 1),
race_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_name, race_id
                                 ORDER BY file_date DESC) AS rn
    FROM rr_drop WHERE driver_name IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM rr_drop WHERE driver_name IS NULL)
"""

# Scored results after all drops (without audit timestamps).
SCORED_RESULTS = PROCESSED_RESULTS + """,
candidates AS (
  SELECT DISTINCT p.file_date, ra.year AS race_year, k.name AS team_name, p.driver_id,
         d.name.forename || d.name.surname AS driver_name, p.race_id, p.position,
         CAST(trunc(p.points) AS INTEGER) AS points, 11 - p.position AS calculated_points
  FROM prepared p
  JOIN drivers d ON d.driverId = p.driver_id AND d.file_date = p.file_date
  JOIN constructors k ON k.constructorId = p.constructor_id AND k.file_date = p.file_date
  JOIN races ra ON ra.raceId = p.race_id AND ra.file_date = p.file_date
  WHERE p.position <= 10),
scored AS (
  SELECT arg_min(race_year, file_date) AS race_year, arg_min(team_name, file_date) AS team_name,
         driver_id, arg_min(driver_name, file_date) AS driver_name, race_id,
         arg_max(position, file_date) AS position, arg_max(points, file_date) AS points,
         arg_max(calculated_points, file_date) AS calculated_points
  FROM candidates GROUP BY driver_id, race_id)
"""

ROWS_PER_RACE_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT race_id, count(*) AS row_count FROM processed_results GROUP BY race_id
ORDER BY race_id DESC
"""

RESULT_KEY_MULTIPLICITY_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT race_id, driver_id, count(*) AS row_count, count(DISTINCT result_id) AS result_ids
FROM processed_results GROUP BY race_id, driver_id
"""

DRIVER_TEAM_SEASON_RANK_SQL = "WITH " + RACE_RESULTS + """,
g AS (
  SELECT race_year, driver_name, driver_nationality, constructor_name,
         sum(CAST(points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
                ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS + """,
g AS (
  SELECT race_year, driver_name, driver_nationality, constructor_name,
         sum(CAST(points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY race_year
                 ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
  FROM g)
SELECT race_year, driver_name, driver_nationality, constructor_name, total_points, wins, rank
FROM (SELECT *, row_number() OVER (PARTITION BY race_year, driver_name
             ORDER BY rank, constructor_name NULLS LAST, driver_nationality NULLS LAST) AS rn
      FROM ranked)
WHERE rn = 1
"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS + """,
g AS (
  SELECT race_year, constructor_name, sum(CAST(points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
               ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

CONSTRUCTOR_CHAMPIONS_SQL = (
    "SELECT race_year, constructor_name, total_points, wins FROM ("
    + CONSTRUCTOR_STANDINGS_SQL + ") WHERE rank = 1"
)

DRIVER_CHAMPIONS_SQL = (
    "SELECT race_year, driver_name, driver_nationality, constructor_name, total_points, wins "
    "FROM (" + DRIVER_STANDINGS_SQL + ") WHERE rank = 1"
)

DRIVER_STANDINGS_WHOLE_SEASON_SQL = "WITH " + RACE_RESULTS + """,
g AS (
  SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         count(DISTINCT constructor_name) AS teams
  FROM race_results WHERE driver_name IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year
               ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

DRIVER_CAREER_SUMMARY_SQL = "WITH " + RACE_RESULTS + """
SELECT driver_name, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(CAST(points AS DOUBLE)) AS total_points, count(DISTINCT race_year) AS seasons,
       min(race_year) AS first_season, max(race_year) AS last_season
FROM race_results WHERE driver_name IS NOT NULL GROUP BY driver_name
"""

SEASON_DRIVER_TOTALS_SQL = "WITH " + RACE_RESULTS + """
SELECT driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
       count(DISTINCT race_name) AS total_races
FROM race_results WHERE race_year = 2020 GROUP BY driver_name
"""


def _dominance(entity: str, points: str, min_rows: int, where: str = "") -> str:
    return f"""
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS {points},
       avg(calculated_points) AS average_points
FROM scored {where} GROUP BY {entity} HAVING count(*) >= {min_rows}
"""


DOMINANT_DRIVERS_SQL = "WITH " + SCORED_RESULTS + _dominance(
    "driver_name", "total_driver_points", 50)
DOMINANT_DRIVERS_ERA_SQL = "WITH " + SCORED_RESULTS + _dominance(
    "driver_name", "total_driver_points", 50, "WHERE race_year BETWEEN 2011 AND 2020")
DOMINANT_TEAMS_ERA_SQL = "WITH " + SCORED_RESULTS + _dominance(
    "team_name", "total_points", 100, "WHERE race_year BETWEEN 2011 AND 2021")
RANKED_DRIVERS_SQL = (
    "WITH " + SCORED_RESULTS + ", d AS (" + _dominance("driver_name", "total_driver_points", 50)
    + ") SELECT *, CAST(rank() OVER (ORDER BY average_points DESC) AS INTEGER) AS driver_rank "
    "FROM d"
)
RANKED_TEAMS_SQL = (
    "WITH " + SCORED_RESULTS + ", d AS (" + _dominance("team_name", "total_driver_points", 100)
    + ") SELECT *, CAST(rank() OVER (ORDER BY average_points DESC) AS INTEGER) AS teams_rank "
    "FROM d"
)
DRIVER_TREND_TOP10_SQL = (
    "WITH " + SCORED_RESULTS + ", d AS (" + _dominance("driver_name", "total_driver_points", 50)
    + "), r AS (SELECT driver_name, rank() OVER (ORDER BY average_points DESC) AS rk FROM d) "
    """
SELECT race_year, driver_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_driver_points,
       avg(calculated_points) AS average_points
FROM scored WHERE driver_name IN (SELECT driver_name FROM r WHERE rk <= 10)
GROUP BY race_year, driver_name
"""
)
TEAM_TREND_TOP5_SQL = (
    "WITH " + SCORED_RESULTS + ", d AS (" + _dominance("team_name", "total_driver_points", 100)
    + "), r AS (SELECT team_name, rank() OVER (ORDER BY average_points DESC) AS rk FROM d) "
    """
SELECT race_year, team_name, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_team_points,
       avg(calculated_points) AS average_points
FROM scored WHERE team_name IN (SELECT team_name FROM r WHERE rk <= 5)
GROUP BY race_year, team_name
"""
)

SEASON_SUMMARY_SQL = "WITH " + PROCESSED_RESULTS + ", " + LAST_RACES + """,
cal AS (SELECT DISTINCT race_id, race_year FROM last_races),
per_season AS (SELECT race_year, count(race_id) AS races FROM cal GROUP BY race_year),
res AS (
  SELECT c.race_year, count(DISTINCT r.race_id) AS races_run, count(*) AS results,
         count(DISTINCT r.driver_id) AS drivers, count(DISTINCT r.constructor_id) AS teams,
         sum(CAST(r.points AS DOUBLE)) AS points, count(r.position) AS classified
  FROM processed_results r JOIN cal c ON c.race_id = r.race_id GROUP BY c.race_year)
SELECT s.race_year, s.races, coalesce(races_run, 0) AS races_run,
       coalesce(results, 0) AS results, coalesce(drivers, 0) AS drivers,
       coalesce(teams, 0) AS teams, coalesce(points, 0.0) AS points,
       classified / results AS classified_share
FROM per_season s LEFT JOIN res USING (race_year)
"""

FASTEST_LAP_PER_RACE_SQL = "WITH " + PROCESSED_LAP_TIMES + """
SELECT race_id, driver_id, lap, milliseconds FROM processed_lap_times l
WHERE milliseconds IS NOT NULL
  AND milliseconds = (SELECT min(milliseconds) FROM processed_lap_times m
                      WHERE m.race_id = l.race_id)
"""

LAPS_LED_SQL = "WITH " + PROCESSED_LAP_TIMES + """
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_led, max(lap) AS last_led
FROM processed_lap_times WHERE position = 1 GROUP BY race_id, driver_id
"""

LAP_TIME_STATS_SQL = "WITH " + PROCESSED_LAP_TIMES + """
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM processed_lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id
"""

PIT_STOP_SUMMARY_SQL = "WITH " + PROCESSED_PIT_STOPS + """,
one AS (
  SELECT race_id, driver_id, trim(stop) AS stop_no, any_value(lap) AS lap,
         any_value(milliseconds) AS milliseconds
  FROM processed_pit_stops GROUP BY race_id, driver_id, trim(stop))
SELECT race_id, driver_id, count(stop_no) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM one GROUP BY race_id, driver_id
"""

GRID_VS_FINISH_SQL = "WITH " + PROCESSED_RESULTS + ", " + PROCESSED_QUALIFYING + """,
q AS (SELECT race_id, driver_id, arg_max(position, qualify_id) AS quali_position
      FROM processed_qualifying GROUP BY race_id, driver_id)
SELECT r.result_id, r.race_id, r.driver_id, q.quali_position, r.grid, r.position_order,
       CASE WHEN r.grid <> 0 THEN r.grid - r.position_order END AS places_gained
FROM processed_results r LEFT JOIN q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
"""

CIRCUIT_WINNERS_SQL = "WITH " + PROCESSED_RESULTS + ", " + LAST_RACES + """
SELECT ra.circuit_id, r.driver_id, count(DISTINCT r.race_id) AS wins,
       min(ra.race_year) AS first_win, max(ra.race_year) AS last_win
FROM processed_results r JOIN last_races ra ON ra.race_id = r.race_id
WHERE r.position = 1 GROUP BY ra.circuit_id, r.driver_id
"""

FIRST_LAP_GAINS_SQL = "WITH " + PROCESSED_RESULTS + ", " + PROCESSED_LAP_TIMES + """
SELECT r.result_id, r.race_id, r.driver_id, r.grid, l.position AS lap1_position,
       r.grid - l.position AS gained
FROM processed_results r
JOIN processed_lap_times l ON l.race_id = r.race_id AND l.driver_id = r.driver_id AND l.lap = 1
WHERE r.grid > 0 AND l.position IS NOT NULL
"""

TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + PROCESSED_RESULTS + ", " + LAST_RACES + """,
cars AS (
  SELECT r.race_id, r.constructor_id, r.driver_id, min(r.position_order) AS finish
  FROM processed_results r
  WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
    AND r.position_order IS NOT NULL
  GROUP BY ALL),
yc AS (SELECT c.*, y.race_year FROM cars c JOIN (SELECT DISTINCT race_id, race_year
       FROM last_races) y USING (race_id))
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(DISTINCT a.race_id) AS races,
       count(*) FILTER (WHERE a.finish < b.finish) AS a_ahead,
       count(*) FILTER (WHERE b.finish < a.finish) AS b_ahead
FROM yc a JOIN yc b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
 AND a.race_year = b.race_year AND a.driver_id < b.driver_id
GROUP BY ALL
"""

RACES_IN_SEASON_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_matches(time, '^\\d{2}:\\d{2}:\\d{2}$')
            THEN try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') END
         AS race_timestamp
FROM races WHERE file_date = (SELECT max(file_date) FROM races) AND year = 2019
"""

RACES_WITH_CIRCUITS_SQL = """
SELECT c.circuitName AS circuit_name, c.Location.locality AS location,
       c.Location.country AS country, r.name AS races_name, r.round
FROM (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)
      AND year = 2019) r
JOIN (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)) c
  ON c.circuitId = r.circuitId
"""

RACES_CIRCUITS_FULL_OUTER_SQL = """
SELECT c.circuitName AS circuit_name, c.Location.locality AS location,
       c.Location.country AS country, r.name AS races_name, r.round
FROM (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)) c
FULL OUTER JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)
      AND year = 2019) r
  ON c.circuitId = r.circuitId
"""

INGEST_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       file_date
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
"""

INGEST_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, circuitName AS name, Location.locality AS location,
       Location.country AS country,
       CASE WHEN trim(Location.lat) = '\\N' THEN NULL
            ELSE TRY_CAST(trim(Location.lat) AS DOUBLE) END AS latitude,
       CASE WHEN trim(Location.long) = '\\N' THEN NULL
            ELSE TRY_CAST(trim(Location.long) AS DOUBLE) END AS longitude,
       file_date
FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
"""

INGEST_RESULTS_SQL = "WITH " + PROCESSED_RESULTS + """
SELECT * FROM processed_results
"""

INGEST_LAP_TIMES_SQL = "WITH " + PROCESSED_LAP_TIMES + """
SELECT race_id, driver_id, lap, position, time, milliseconds, file_date FROM processed_lap_times
"""

INGEST_PIT_STOPS_SQL = "WITH " + PROCESSED_PIT_STOPS + """
SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, file_date
FROM processed_pit_stops
"""

INGEST_QUALIFYING_SQL = "WITH " + PROCESSED_QUALIFYING + """
SELECT qualify_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, file_date
FROM processed_qualifying
"""

APPROX_EXACT_DRIVERS_PER_SEASON_SQL = """
SELECT r.year AS race_year, count(DISTINCT l.driverId) AS drivers,
       count(DISTINCT l.raceId) AS races
FROM lap_times l
JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) r
  ON r.raceId = l.raceId
GROUP BY r.year
"""

# Query name -> reference SQL, for the queries whose full output SQL states.
# Form before each race, each figure looked up afresh among all earlier races.
PRERACE_FEATURES_SQL = f"""
WITH {PROCESSED_RESULTS}, {LAST_RACES},
calendar AS (
  SELECT * FROM last_races WHERE race_year IS NOT NULL AND round IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY race_year, round, circuit_id NULLS LAST) = 1),
cars AS (
  SELECT r.race_id, driver_id, constructor_id, grid, position, position_order AS finish, race_year, circuit_id,
         (race_year, round, r.race_id) AS place
  FROM processed_results r JOIN calendar c ON r.race_id = c.race_id WHERE driver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.race_id, driver_id ORDER BY position_order NULLS LAST, result_id) = 1)
SELECT race_id, driver_id, constructor_id, grid,
  (SELECT count(*) FROM cars e WHERE e.driver_id = c.driver_id AND e.place < c.place) AS starts,
  (SELECT count(*) FROM cars e WHERE e.driver_id = c.driver_id AND e.place < c.place AND e.position = 1) AS wins,
  avg(finish) OVER (PARTITION BY driver_id ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_finish,
  (SELECT count(*) FROM cars e WHERE e.driver_id = c.driver_id AND e.place < c.place AND e.circuit_id = c.circuit_id)
    AS circuit_starts,
  (SELECT avg(e.finish) FROM cars e WHERE e.constructor_id = c.constructor_id AND e.race_year = c.race_year
    AND e.place < c.place) AS team_finish,
  finish
FROM cars c
"""

OVERTAKES_SQL = f"""
WITH {PROCESSED_LAP_TIMES}, {PROCESSED_PIT_STOPS},
moves AS (
  SELECT n.race_id, n.driver_id, n.lap, p.position AS was, n.position AS now
  FROM processed_lap_times n
  JOIN processed_lap_times p ON p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap = n.lap - 1
  WHERE n.race_id IN (SELECT race_id FROM processed_pit_stops)
    AND NOT EXISTS (SELECT 1 FROM processed_pit_stops s WHERE s.race_id = n.race_id
                    AND s.driver_id = n.driver_id AND (s.lap = n.lap OR s.lap = n.lap - 1)))
SELECT a.race_id, a.driver_id, b.driver_id AS passed_driver_id, count(*) AS passes
FROM moves a JOIN moves b ON a.race_id = b.race_id AND a.lap = b.lap AND a.was > b.was AND a.now < b.now
GROUP BY ALL
"""

RACE_DATA_CONFLICTS_SQL = f"""
WITH {PROCESSED_RESULTS}, {PROCESSED_LAP_TIMES}, {PROCESSED_PIT_STOPS}, {PROCESSED_QUALIFYING},
known AS (SELECT race_id, driver_id, laps, constructor_id FROM processed_results WHERE driver_id IS NOT NULL),
cars AS (SELECT DISTINCT race_id, driver_id FROM known),
counted AS (
  SELECT c.*, (SELECT count(*) FROM processed_lap_times l WHERE l.race_id = c.race_id AND l.driver_id = c.driver_id) AS n
  FROM cars c WHERE c.race_id IN (SELECT race_id FROM processed_lap_times)),
seen AS (
  SELECT race_id, driver_id FROM processed_lap_times UNION SELECT race_id, driver_id FROM processed_pit_stops
  UNION SELECT race_id, driver_id FROM processed_qualifying WHERE driver_id IS NOT NULL)
SELECT s.race_id, s.driver_id, 'no_result' AS finding FROM seen s ANTI JOIN cars USING (race_id, driver_id)
UNION ALL
SELECT c.race_id, c.driver_id, 'lap_count' FROM counted c WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.race_id = c.race_id AND k.driver_id = c.driver_id AND (k.laps IS NULL OR k.laps = c.n))
UNION ALL
SELECT DISTINCT s.race_id, s.driver_id, 'stop_after_end' FROM processed_pit_stops s SEMI JOIN cars USING (race_id, driver_id)
WHERE s.lap IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known k WHERE k.race_id = s.race_id AND k.driver_id = s.driver_id AND (k.laps IS NULL OR k.laps >= s.lap))
UNION ALL
SELECT DISTINCT q.race_id, q.driver_id, 'other_team' FROM processed_qualifying q SEMI JOIN cars USING (race_id, driver_id)
WHERE q.constructor_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known k WHERE k.race_id = q.race_id AND k.driver_id = q.driver_id
  AND (k.constructor_id IS NULL OR k.constructor_id = q.constructor_id))
"""

REFERENCE_SQL = {
    "overtakes": OVERTAKES_SQL,
    "race_data_conflicts": RACE_DATA_CONFLICTS_SQL,
    "prerace_features": PRERACE_FEATURES_SQL,
    "driver_team_season_rank": DRIVER_TEAM_SEASON_RANK_SQL,
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "constructor_champions": CONSTRUCTOR_CHAMPIONS_SQL,
    "driver_champions": DRIVER_CHAMPIONS_SQL,
    "driver_standings_whole_season": DRIVER_STANDINGS_WHOLE_SEASON_SQL,
    "driver_career_summary": DRIVER_CAREER_SUMMARY_SQL,
    "season_driver_totals": SEASON_DRIVER_TOTALS_SQL,
    "dominant_drivers": DOMINANT_DRIVERS_SQL,
    "dominant_drivers_era": DOMINANT_DRIVERS_ERA_SQL,
    "dominant_teams_era": DOMINANT_TEAMS_ERA_SQL,
    "ranked_drivers": RANKED_DRIVERS_SQL,
    "ranked_teams": RANKED_TEAMS_SQL,
    "driver_trend_top10": DRIVER_TREND_TOP10_SQL,
    "team_trend_top5": TEAM_TREND_TOP5_SQL,
    "season_summary": SEASON_SUMMARY_SQL,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE_SQL,
    "laps_led": LAPS_LED_SQL,
    "lap_time_stats": LAP_TIME_STATS_SQL,
    "pit_stop_summary": PIT_STOP_SUMMARY_SQL,
    "grid_vs_finish": GRID_VS_FINISH_SQL,
    "circuit_winners": CIRCUIT_WINNERS_SQL,
    "first_lap_gains": FIRST_LAP_GAINS_SQL,
    "teammate_head_to_head": TEAMMATE_HEAD_TO_HEAD_SQL,
    "races_in_season": RACES_IN_SEASON_SQL,
    "races_with_circuits": RACES_WITH_CIRCUITS_SQL,
    "races_circuits_full_outer": RACES_CIRCUITS_FULL_OUTER_SQL,
}

# Reference SQL covering a query's columns except its load-time audit column.
REFERENCE_SQL_WITHOUT_AUDIT = {
    "ingest_constructors": INGEST_CONSTRUCTORS_SQL,
    "ingest_circuits": INGEST_CIRCUITS_SQL,
    "ingest_results": INGEST_RESULTS_SQL,
    "ingest_lap_times": INGEST_LAP_TIMES_SQL,
    "ingest_pit_stops": INGEST_PIT_STOPS_SQL,
    "ingest_qualifying": INGEST_QUALIFYING_SQL,
}
