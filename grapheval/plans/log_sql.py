"""Reference SQL for the event-log and run-sheet queries, in DuckDB's dialect.

Each constant restates one query over the views ``event_lines`` and
``run_sheet_lines``.  Line order is computed straight from its definition
(a row number per log), independently of the Spark side's per-file offsets.
The tests run these in DuckDB and compare with the Spark results.
"""

# Lines of good logs in order, with their parse.
_LINES = r"""
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(file, '(^|/)events_[0-9]+_[^/]*$')
                 THEN CAST(regexp_extract(file, '(^|/)events_([0-9]+)_[^/]*$', 2) AS BIGINT) ELSE 0 END AS n
  FROM event_lines),
o AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY n, line_no, file) AS seq FROM f),
nb AS (SELECT * FROM o WHERE NOT regexp_full_match(value, '\s*')),
bad AS (SELECT DISTINCT log_id FROM nb
         WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <> 'OBJECT'),
ev AS (SELECT log_id, seq, value, CASE WHEN json_type(value, '$.Event') = 'VARCHAR' THEN json_extract_string(value, '$.Event') END AS event
       FROM nb WHERE log_id NOT IN (SELECT log_id FROM bad) AND json_valid(value))
"""

EVENT_LOG_SCAN = _LINES + "SELECT log_id, seq::BIGINT AS seq, event FROM ev"


def _long(path: str) -> str:
    return f"TRY_CAST(json_extract(value, '{path}') AS BIGINT)"


def _text(path: str) -> str:
    return f"json_extract_string(value, '{path}')"


_TASKS = _LINES + f""",
t AS (
  SELECT log_id, seq::BIGINT AS seq,
    {_long('$."Stage ID"')} AS stage_id,
    coalesce({_long('$."Stage Attempt ID"')}, 0) AS stage_attempt_id,
    {_text('$."Task Info"."Executor ID"')} AS executor_id,
    {_text('$."Task Info".Host')} AS host,
    {_text('$."Task End Reason".Reason')} AS reason,
    CASE WHEN {_text('$."Task End Reason".Reason')} IS NOT DISTINCT FROM 'Success' THEN 0 ELSE 1 END::BIGINT AS failed,
    coalesce({_long('$."Task Metrics"."Executor Run Time"')}, 0) AS run_ms,
    coalesce({_long('$."Task Metrics"."JVM GC Time"')}, 0) AS gc_ms,
    coalesce({_long('$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"')}, 0) AS local_bytes,
    coalesce({_long('$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"')}, 0) AS remote_bytes,
    coalesce(nullif({_long('$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read To Disk"')}, 0),
             nullif({_long('$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes ReadToDisk"')}, 0), 0)
      AS remote_disk_bytes,
    coalesce({_long('$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')}, 0) AS written_bytes,
    coalesce({_long('$."Task Metrics"."Memory Bytes Spilled"')}, 0) AS memory_spill_bytes,
    coalesce({_long('$."Task Metrics"."Disk Bytes Spilled"')}, 0) AS disk_spill_bytes
  FROM ev WHERE event = 'SparkListenerTaskEnd')
"""

TASK_METRICS = _TASKS + "SELECT * FROM t"

STAGE_TOTALS = _TASKS + """
SELECT log_id, stage_id, sum(run_ms)::BIGINT AS run_ms, sum(gc_ms)::BIGINT AS gc_ms,
  sum(local_bytes + remote_bytes + remote_disk_bytes)::BIGINT AS shuffle_read_bytes,
  sum(written_bytes)::BIGINT AS shuffle_write_bytes,
  sum(memory_spill_bytes + disk_spill_bytes)::BIGINT AS spill_bytes
FROM t WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id
"""

STAGE_ATTEMPT_TOTALS = _TASKS + """
SELECT log_id, stage_id, stage_attempt_id, sum(run_ms)::BIGINT AS run_ms, sum(gc_ms)::BIGINT AS gc_ms,
  sum(local_bytes + remote_bytes + remote_disk_bytes)::BIGINT AS shuffle_read_bytes,
  sum(written_bytes)::BIGINT AS shuffle_write_bytes,
  sum(memory_spill_bytes + disk_spill_bytes)::BIGINT AS spill_bytes,
  sum(failed)::BIGINT AS task_failed
FROM t WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id, stage_attempt_id
"""

# Task attribution: the only executor added on the task's host at earlier lines.
_ATTRIBUTED = _TASKS + """,
adds AS (
  SELECT log_id, seq, json_extract_string(value, '$."Executor ID"') AS executor_id,
         coalesce(nullif(json_extract_string(value, '$."Executor Info".Host'), ''),
                  json_extract_string(value, '$."Executor Info"."Executor Host"')) AS host
  FROM ev WHERE event = 'SparkListenerExecutorAdded'),
good_adds AS (SELECT * FROM adds WHERE executor_id <> '' AND host <> ''),
cand AS (
  SELECT t.log_id, t.seq, count(DISTINCT a.executor_id) AS k, min(a.executor_id) AS only_executor
  FROM t JOIN good_adds a ON a.log_id = t.log_id AND a.host = t.host AND a.seq < t.seq
  WHERE coalesce(t.executor_id, '') = '' AND t.host <> ''
  GROUP BY t.log_id, t.seq),
attributed AS (
  SELECT t.*,
    CASE WHEN coalesce(t.executor_id, '') <> '' THEN t.executor_id WHEN c.k = 1 THEN c.only_executor END AS exec,
    CASE WHEN coalesce(t.executor_id, '') <> '' THEN 'direct' WHEN c.k = 1 THEN 'host' ELSE 'none' END AS attribution
  FROM t LEFT JOIN cand c USING (log_id, seq))
"""

TASK_ATTRIBUTION = _ATTRIBUTED + "SELECT log_id, seq, exec AS executor_id, attribution FROM attributed"

# Per-executor pieces, as CTE fragments that later queries combine.
_TOTALS_CTES = """,
totals AS (
  SELECT log_id, exec AS executor_id, sum(run_ms)::BIGINT AS run_ms, sum(gc_ms)::BIGINT AS gc_ms,
    sum(local_bytes + remote_bytes + remote_disk_bytes)::BIGINT AS shuffle_read_bytes,
    sum(written_bytes)::BIGINT AS shuffle_write_bytes,
    sum(memory_spill_bytes)::BIGINT AS memory_spill_bytes, sum(disk_spill_bytes)::BIGINT AS disk_spill_bytes,
    count(*)::BIGINT AS tasks_total, sum(failed)::BIGINT AS tasks_failed
  FROM attributed WHERE exec IS NOT NULL GROUP BY log_id, exec)
"""

_LIFETIME_CTES = """,
le AS (SELECT log_id, seq, event, value, json_extract_string(value, '$."Executor ID"') AS executor_id
       FROM ev WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved')),
le2 AS (SELECT * FROM le WHERE executor_id <> ''),
life_add AS (
  SELECT log_id, executor_id, arg_max(struct_pack(
      host := coalesce(nullif(json_extract_string(value, '$."Executor Info".Host'), ''),
                       json_extract_string(value, '$."Executor Info"."Executor Host"')),
      cores := TRY_CAST(json_extract(value, '$."Executor Info"."Total Cores"') AS BIGINT),
      rp := coalesce(TRY_CAST(json_extract(value, '$."Executor Info"."Resource Profile Id"') AS BIGINT),
                     TRY_CAST(json_extract(value, '$."Resource Profile Id"') AS BIGINT)),
      ts := TRY_CAST(json_extract(value, '$.Timestamp') AS BIGINT)), seq) AS s
  FROM le2 WHERE event = 'SparkListenerExecutorAdded' GROUP BY ALL),
life_rem AS (
  SELECT log_id, executor_id, arg_max(struct_pack(ts := TRY_CAST(json_extract(value, '$.Timestamp') AS BIGINT)), seq) AS s
  FROM le2 WHERE event = 'SparkListenerExecutorRemoved' GROUP BY ALL),
life_ids AS (SELECT DISTINCT log_id, executor_id FROM le2),
lifetime AS (
  SELECT life_ids.log_id, life_ids.executor_id, life_add.s.host AS host, life_add.s.cores AS total_cores,
         life_add.s.rp AS resource_profile_id, life_add.s.ts AS add_time, life_rem.s.ts AS remove_time
  FROM life_ids LEFT JOIN life_add USING (log_id, executor_id) LEFT JOIN life_rem USING (log_id, executor_id))
"""

_MEMORY_CTES = """,
bm AS (
  SELECT log_id, seq,
    coalesce(json_extract_string(value, '$."Block Manager ID"."Executor ID"'),
             json_extract_string(value, '$."Block Manager"."Executor ID"')) AS executor_id,
    coalesce(TRY_CAST(json_extract(value, '$."Maximum Onheap Memory"') AS BIGINT),
             TRY_CAST(json_extract(value, '$."Block Manager"."Maximum OnHeap Memory"') AS BIGINT), 0) AS on_heap,
    coalesce(TRY_CAST(json_extract(value, '$."Maximum Offheap Memory"') AS BIGINT),
             TRY_CAST(json_extract(value, '$."Block Manager"."Maximum OffHeap Memory"') AS BIGINT), 0) AS off_heap
  FROM ev WHERE event = 'SparkListenerBlockManagerAdded'),
memory AS (
  SELECT log_id, executor_id, arg_max(struct_pack(a := on_heap, b := off_heap), seq).a AS max_onheap_bytes,
         arg_max(struct_pack(a := on_heap, b := off_heap), seq).b AS max_offheap_bytes
  FROM bm WHERE executor_id <> '' GROUP BY log_id, executor_id)
"""

_EXECUTORS = _ATTRIBUTED + _TOTALS_CTES + _LIFETIME_CTES + _MEMORY_CTES + """,
ids AS (SELECT log_id, executor_id FROM totals UNION SELECT log_id, executor_id FROM lifetime
        UNION SELECT log_id, executor_id FROM memory)
"""

EXECUTOR_TOTALS = _ATTRIBUTED + _TOTALS_CTES + "SELECT * FROM totals"

HOST_EXECUTORS = _ATTRIBUTED + """,
first_add AS (SELECT log_id, host, executor_id, min(seq) AS s FROM good_adds GROUP BY ALL)
SELECT log_id, host, list(executor_id ORDER BY s) AS executors, count(*)::BIGINT AS executor_count
FROM first_add GROUP BY log_id, host
"""

EXECUTOR_LIFETIME = _LINES + _LIFETIME_CTES + "SELECT * FROM lifetime"

EXECUTOR_UPTIME = _LINES + _LIFETIME_CTES + """
SELECT log_id, executor_id, add_time, remove_time, remove_time - add_time AS uptime_ms FROM lifetime
"""

EXECUTOR_MEMORY = _LINES + _MEMORY_CTES + "SELECT * FROM memory"

EXECUTOR_IDS = _EXECUTORS + "SELECT * FROM ids"

_COMPLETION_CTES = """,
sc AS (
  SELECT log_id, seq, TRY_CAST(json_extract(value, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
    coalesce(TRY_CAST(json_extract(value, '$."Stage Info"."Stage Attempt ID"') AS BIGINT), 0) AS attempt,
    json_extract_string(value, '$."Stage Info"."Stage Name"') AS name
  FROM ev WHERE event = 'SparkListenerStageCompleted')
"""

_COMPLETIONS = _LINES + _COMPLETION_CTES

STAGE_NAMES = _COMPLETIONS + """
SELECT log_id, stage_id, arg_max(struct_pack(n := name), seq).n AS stage_name
FROM sc WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id
"""

STAGE_ATTEMPT_NAMES = _COMPLETIONS + """
SELECT log_id, stage_id, attempt AS stage_attempt_id, arg_max(struct_pack(n := name), seq).n AS stage_name
FROM sc WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id, attempt
"""

_PROPERTY_CTES = """,
env AS (SELECT log_id, seq, json_extract(value, '$."Spark Properties"') AS p
        FROM ev WHERE event = 'SparkListenerEnvironmentUpdate'),
ne AS (SELECT * FROM env WHERE json_type(p) = 'OBJECT' AND len(json_keys(p)) > 0),
fp AS (SELECT log_id, arg_min(p, seq) AS p FROM ne GROUP BY log_id),
logs AS (SELECT DISTINCT log_id FROM event_lines WHERE log_id NOT IN (SELECT log_id FROM bad))
"""

_FIRST_PROPERTIES = _LINES + _PROPERTY_CTES

SPARK_PROPERTIES = _FIRST_PROPERTIES + """
SELECT log_id, k AS key, json_extract_string(p, '$."' || k || '"') AS value
FROM fp, unnest(json_keys(p)) AS u(k)
"""

# The eight reported settings: (property key, column name).
_SETTINGS = (
    ("spark.executor.instances", "spark_executor_instances"),
    ("spark.executor.cores", "spark_executor_cores"),
    ("spark.executor.memory", "spark_executor_memory"),
    ("spark.executor.memoryOverhead", "spark_executor_memoryoverhead"),
    ("spark.default.parallelism", "spark_default_parallelism"),
    ("spark.serializer", "spark_serializer"),
    ("spark.memory.fraction", "spark_memory_fraction"),
    ("spark.shuffle.compress", "spark_shuffle_compress"),
)
_SETTING_COLUMNS = ", ".join(f"config.{name}" for _, name in _SETTINGS)

_CONFIG_CTES = """,
config AS (SELECT logs.log_id, """ + ", ".join(
    f"json_extract_string(p, '$.\"{key}\"') AS {name}" for key, name in _SETTINGS
) + """ FROM logs LEFT JOIN fp USING (log_id))
"""

RUN_CONFIG = _FIRST_PROPERTIES + _CONFIG_CTES + "SELECT * FROM config"

# Needs the task CTEs and ``logs``.
_SUMMARY_CTES = """,
st AS (SELECT log_id, arg_min(struct_pack(a := json_extract_string(value, '$."App ID"'),
                                          n := json_extract_string(value, '$."App Name"'),
                                          ts := TRY_CAST(json_extract(value, '$.Timestamp') AS BIGINT)), seq) AS s
       FROM ev WHERE event = 'SparkListenerApplicationStart' GROUP BY log_id),
en AS (SELECT log_id, arg_max(struct_pack(ts := TRY_CAST(json_extract(value, '$.Timestamp') AS BIGINT)), seq) AS e
       FROM ev WHERE event = 'SparkListenerApplicationEnd' GROUP BY log_id),
sums AS (SELECT log_id, sum(gc_ms) AS g, sum(run_ms) AS r, sum(local_bytes + remote_bytes + remote_disk_bytes) AS rd,
                sum(written_bytes) AS w, sum(memory_spill_bytes) AS m, sum(disk_spill_bytes) AS d
         FROM t GROUP BY log_id),
summary AS (
  SELECT logs.log_id, st.s.a AS app_id, st.s.n AS app_name,
    (en.e.ts - st.s.ts)::DOUBLE / 1000 AS duration_s,
    coalesce(g, 0)::DOUBLE / 1000 AS gc_s, coalesce(r, 0)::DOUBLE / 1000 AS exec_runtime_s,
    coalesce(rd, 0)::DOUBLE / 1e9 AS shuffle_read_gb, coalesce(w, 0)::DOUBLE / 1e9 AS shuffle_write_gb,
    coalesce(m, 0)::DOUBLE / 1e6 AS spill_mem_mb, coalesce(d, 0)::DOUBLE / 1e6 AS spill_disk_mb
  FROM logs LEFT JOIN st USING (log_id) LEFT JOIN en USING (log_id) LEFT JOIN sums USING (log_id)),
log_app AS (SELECT app_id, min(log_id) AS log_id FROM summary WHERE app_id IS NOT NULL GROUP BY app_id)
"""

RUN_SUMMARY = _TASKS + _PROPERTY_CTES + _SUMMARY_CTES + "SELECT * FROM summary"

STAGE_SKEW = _TASKS + """
SELECT log_id, stage_id, count(*)::BIGINT AS tasks, quantile_disc(run_ms, 0.5)::BIGINT AS median_run_ms,
  max(run_ms)::BIGINT AS max_run_ms,
  CASE WHEN quantile_disc(run_ms, 0.5) <> 0 THEN max(run_ms)::DOUBLE / quantile_disc(run_ms, 0.5) END AS skew
FROM t WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id
"""

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DOUBLES = ("duration_s", "gc_s", "exec_runtime_s", "shuffle_read_gb", "shuffle_write_gb", "spill_mem_mb", "spill_disk_mb")

_SHEET_CTES = """,
once AS (SELECT DISTINCT ON (sheet, line_no) sheet, line_no, value FROM run_sheet_lines),
sd AS (SELECT sheet, line_no,
              list_transform(string_split(value, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
       FROM once WHERE line_no <> 1 AND NOT regexp_full_match(value, '\\s*')),
sg AS (SELECT sheet, line_no, list_transform(f, lambda x: nullif(x, '')) AS f FROM sd),
sheet AS (
  SELECT sheet, line_no, f[1] AS algorithm, f[2] AS dataset,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS run_id,
    f[4] AS app_id, """ + ",\n    ".join(
    f"CASE WHEN regexp_full_match(f[{i}], '{_NUMBER}') THEN TRY_CAST(f[{i}] AS DOUBLE) END AS {name}"
    for i, name in enumerate(_DOUBLES, start=5)
) + """
  FROM sg),
runs AS (
  SELECT app_id, arg_min(struct_pack(algorithm := algorithm, dataset := dataset, duration_s := duration_s,
                                     gc_s := gc_s), struct_pack(s := sheet, l := line_no)) AS r
  FROM sheet WHERE app_id IS NOT NULL GROUP BY app_id),
runs2 AS (SELECT app_id, r.algorithm AS algorithm, r.dataset AS dataset, r.duration_s AS duration_s, r.gc_s AS gc_s
          FROM runs)
"""

RUN_TABLE_SCAN = _LINES + _SHEET_CTES + "SELECT * FROM sheet"

BAD_EVENT_LINES = r"""
SELECT line_id, log_id, file, line_no, value FROM event_lines
WHERE NOT regexp_full_match(value, '\s*')
  AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <> 'OBJECT'
"""

EVENT_KIND_COUNTS = _LINES + "SELECT log_id, event, count(*)::BIGINT AS lines FROM ev GROUP BY log_id, event"

EVENT_TYPE_FILTER = _COMPLETIONS + """
SELECT log_id, seq::BIGINT AS seq, stage_id,
  TRY_CAST(json_extract(value, '$."Stage Info"."Stage Attempt ID"') AS BIGINT) AS stage_attempt_id, name AS stage_name
FROM sc JOIN ev USING (log_id, seq)
"""

TASK_END_REASONS = _TASKS + """
SELECT log_id, reason, max(failed)::BIGINT AS failed, count(*)::BIGINT AS tasks FROM t GROUP BY log_id, reason
"""

SHUFFLE_MEGABYTES = _TASKS + """
SELECT log_id, seq, (local_bytes + remote_bytes + remote_disk_bytes)::DOUBLE / 1e6 AS shuffle_read_mb,
       written_bytes::DOUBLE / 1e6 AS shuffle_write_mb FROM t
"""

SPILL_MEGABYTES = _TASKS + """
SELECT log_id, seq, memory_spill_bytes::DOUBLE / 1e6 AS memory_spill_mb, disk_spill_bytes::DOUBLE / 1e6 AS disk_spill_mb,
       (memory_spill_bytes + disk_spill_bytes)::DOUBLE / 1e6 AS spill_mb FROM t
"""

HOST_TASK_FAILURES = _TASKS + """
SELECT log_id, host, count(*)::BIGINT AS tasks, sum(failed)::BIGINT AS failed,
       sum(failed)::DOUBLE / count(*) AS failure_rate FROM t GROUP BY log_id, host
"""

ATTRIBUTION_COUNTS = _ATTRIBUTED + """,
logs AS (SELECT DISTINCT log_id FROM event_lines WHERE log_id NOT IN (SELECT log_id FROM bad)),
c AS (SELECT log_id, count(*) AS tasks, count(*) FILTER (attribution = 'host') AS via_host,
             count(*) FILTER (attribution = 'none') AS unattributed FROM attributed GROUP BY log_id)
SELECT logs.log_id, coalesce(tasks, 0)::BIGINT AS tasks, coalesce(via_host, 0)::BIGINT AS via_host,
       coalesce(unattributed, 0)::BIGINT AS unattributed
FROM logs LEFT JOIN c USING (log_id)
"""

GC_SHARE_BY_RUN = _TASKS + _PROPERTY_CTES + """
SELECT t.log_id, sum(run_ms)::BIGINT AS run_ms, sum(gc_ms)::BIGINT AS gc_ms,
  CASE WHEN sum(run_ms) <> 0 THEN sum(gc_ms)::DOUBLE / sum(run_ms) END AS gc_share,
  any_value(json_extract_string(p, '$."spark.executor.memory"')) AS spark_executor_memory,
  any_value(json_extract_string(p, '$."spark.serializer"')) AS spark_serializer
FROM t LEFT JOIN fp USING (log_id) GROUP BY t.log_id
"""

EXECUTOR_REPORT = _EXECUTORS + _PROPERTY_CTES + _CONFIG_CTES + """
SELECT ids.log_id, ids.executor_id, lifetime.host, lifetime.total_cores, lifetime.resource_profile_id,
  lifetime.remove_time - lifetime.add_time AS uptime_ms,
  coalesce(memory.max_onheap_bytes, 0)::DOUBLE / 1e6 AS max_onheap_mb,
  coalesce(memory.max_offheap_bytes, 0)::DOUBLE / 1e6 AS max_offheap_mb,
  coalesce(totals.run_ms, 0)::BIGINT AS executor_run_time_ms, coalesce(totals.gc_ms, 0)::BIGINT AS jvm_gc_time_ms,
  coalesce(totals.shuffle_read_bytes, 0)::DOUBLE / 1e6 AS shuffle_read_mb,
  coalesce(totals.shuffle_write_bytes, 0)::DOUBLE / 1e6 AS shuffle_write_mb,
  coalesce(totals.memory_spill_bytes, 0)::DOUBLE / 1e6 AS memory_spill_mb,
  coalesce(totals.disk_spill_bytes, 0)::DOUBLE / 1e6 AS disk_spill_mb,
  coalesce(totals.tasks_total, 0)::BIGINT AS tasks_total, coalesce(totals.tasks_failed, 0)::BIGINT AS tasks_failed,
  """ + _SETTING_COLUMNS + """
FROM ids LEFT JOIN lifetime USING (log_id, executor_id) LEFT JOIN memory USING (log_id, executor_id)
  LEFT JOIN totals USING (log_id, executor_id) LEFT JOIN config USING (log_id)
"""

LOG_COVERAGE = _EXECUTORS + _PROPERTY_CTES + """
SELECT logs.log_id, coalesce(tc.n, 0)::BIGINT AS tasks, coalesce(ec.n, 0)::BIGINT AS executors
FROM logs LEFT JOIN (SELECT log_id, count(*) AS n FROM t GROUP BY log_id) tc USING (log_id)
  LEFT JOIN (SELECT log_id, count(*) AS n FROM ids GROUP BY log_id) ec USING (log_id)
"""

STAGE_ATTEMPT_REPORT = _TASKS + _COMPLETION_CTES + _PROPERTY_CTES + _CONFIG_CTES + """,
sat AS (SELECT log_id, stage_id, stage_attempt_id, sum(run_ms) AS r, sum(gc_ms) AS g,
               sum(local_bytes + remote_bytes + remote_disk_bytes) AS rd, sum(written_bytes) AS w,
               sum(memory_spill_bytes + disk_spill_bytes) AS sp, sum(failed) AS nf
        FROM t WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id, stage_attempt_id),
san AS (SELECT log_id, stage_id, attempt AS stage_attempt_id, arg_max(struct_pack(n := name), seq).n AS stage_name
        FROM sc WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id, attempt)
SELECT sat.log_id, sat.stage_id, sat.stage_attempt_id, san.stage_name, r::BIGINT AS executor_run_time_ms,
  g::BIGINT AS gc_time_ms, rd::DOUBLE / 1e6 AS shuffle_read_mb, w::DOUBLE / 1e6 AS shuffle_write_mb,
  sp::DOUBLE / 1e6 AS spill_mb, nf::BIGINT AS task_failed, """ + _SETTING_COLUMNS + """
FROM sat LEFT JOIN san USING (log_id, stage_id, stage_attempt_id) LEFT JOIN config USING (log_id)
"""

STAGE_REPORT = _TASKS + _COMPLETION_CTES + """,
stt AS (SELECT log_id, stage_id, sum(run_ms) AS r, sum(gc_ms) AS g,
               sum(local_bytes + remote_bytes + remote_disk_bytes) AS rd, sum(written_bytes) AS w,
               sum(memory_spill_bytes + disk_spill_bytes) AS sp
        FROM t WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id),
stn AS (SELECT log_id, stage_id, arg_max(struct_pack(n := name), seq).n AS stage_name
        FROM sc WHERE stage_id IS NOT NULL GROUP BY log_id, stage_id)
SELECT stt.log_id, stt.stage_id, stn.stage_name, r::BIGINT AS executor_run_time_ms, g::BIGINT AS gc_time_ms,
  rd::DOUBLE / 1e6 AS shuffle_read_mb, w::DOUBLE / 1e6 AS shuffle_write_mb, sp::DOUBLE / 1e6 AS spill_mb
FROM stt LEFT JOIN stn USING (log_id, stage_id)
"""

RUN_SHEET_VS_LOGS = _TASKS + _PROPERTY_CTES + _SUMMARY_CTES + _SHEET_CTES + """
SELECT runs2.app_id, log_app.log_id, runs2.duration_s AS sheet_duration_s, runs2.gc_s AS sheet_gc_s,
  summary.duration_s AS log_duration_s, summary.gc_s AS log_gc_s,
  runs2.duration_s - summary.duration_s AS diff_duration_s
FROM runs2 LEFT JOIN log_app USING (app_id) LEFT JOIN summary ON summary.log_id = log_app.log_id
"""

CONFIG_COMPARISON = _TASKS + _PROPERTY_CTES + _CONFIG_CTES + _SUMMARY_CTES + _SHEET_CTES + """,
cruns AS (SELECT upper(runs2.algorithm) AS algorithm, upper(runs2.dataset) AS dataset,
                 config.spark_serializer AS factor, runs2.duration_s
          FROM runs2 LEFT JOIN log_app USING (app_id) LEFT JOIN config ON config.log_id = log_app.log_id
          WHERE runs2.duration_s IS NOT NULL),
stats AS (SELECT algorithm, dataset, factor, count(*)::BIGINT AS runs, avg(duration_s) AS mean_s,
                 median(duration_s) AS median_s FROM cruns GROUP BY ALL),
base AS (SELECT algorithm, dataset, mean_s AS b FROM stats WHERE factor = 'org.apache.spark.serializer.KryoSerializer')
SELECT stats.algorithm, stats.dataset, factor, runs, mean_s, median_s,
  CASE WHEN b <> 0 THEN 100 * (mean_s - b) / b END AS change_pct
FROM stats LEFT JOIN base ON stats.algorithm IS NOT DISTINCT FROM base.algorithm
  AND stats.dataset IS NOT DISTINCT FROM base.dataset
"""

MEMORY_SWEEP_COMPARISON = _TASKS + _PROPERTY_CTES + _CONFIG_CTES + _SUMMARY_CTES + """,
mruns AS (SELECT summary.app_name, config.spark_executor_memory AS factor, summary.duration_s
          FROM summary LEFT JOIN config USING (log_id) WHERE summary.duration_s IS NOT NULL),
mstats AS (SELECT app_name, factor, count(*)::BIGINT AS runs, avg(duration_s) AS mean_s,
                  median(duration_s) AS median_s FROM mruns GROUP BY ALL),
mbase AS (SELECT app_name, mean_s AS b FROM mstats WHERE factor = '3g')
SELECT mstats.app_name, factor, runs, mean_s, median_s, CASE WHEN b <> 0 THEN 100 * (mean_s - b) / b END AS change_pct
FROM mstats LEFT JOIN mbase ON mstats.app_name IS NOT DISTINCT FROM mbase.app_name
"""

LIVE_RUN_STATUS = _TASKS + _COMPLETION_CTES + _PROPERTY_CTES + _SUMMARY_CTES + """,
tk AS (SELECT log_id, count(*) AS n, sum(failed) AS nf FROM t GROUP BY log_id),
sd AS (SELECT log_id, count(DISTINCT (stage_id, attempt)) AS n FROM sc WHERE stage_id IS NOT NULL GROUP BY log_id),
lastev AS (SELECT log_id, executor_id, arg_max(event, seq) AS e
           FROM (SELECT log_id, seq, event, json_extract_string(value, '$."Executor ID"') AS executor_id FROM ev
                 WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved'))
           WHERE executor_id <> '' GROUP BY log_id, executor_id),
al AS (SELECT log_id, count(*) FILTER (e = 'SparkListenerExecutorAdded') AS n FROM lastev GROUP BY log_id),
fin AS (SELECT DISTINCT log_id FROM ev WHERE event = 'SparkListenerApplicationEnd')
SELECT logs.log_id, summary.app_id, coalesce(tk.n, 0)::BIGINT AS tasks_done, coalesce(tk.nf, 0)::BIGINT AS tasks_failed,
  coalesce(sd.n, 0)::BIGINT AS stages_completed, coalesce(al.n, 0)::BIGINT AS executors_alive,
  fin.log_id IS NOT NULL AS finished
FROM logs LEFT JOIN summary USING (log_id) LEFT JOIN tk USING (log_id) LEFT JOIN sd USING (log_id)
  LEFT JOIN al USING (log_id) LEFT JOIN fin USING (log_id)
"""

EVENT_LOG_INGEST = _LINES + "SELECT log_id, seq::BIGINT AS seq, event, value AS line FROM ev"

STAGE_PREVIEW = """
SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY stage_id)::BIGINT AS position
FROM (""" + STAGE_REPORT + """) report
QUALIFY position <= 5
"""

JOB_REPORT = _TASKS + f""",
js AS (SELECT log_id, seq, {_long('$."Job ID"')} AS job_id, json_extract_string(value, '$.Properties."spark.job.description"') AS description,
         {_long('$."Submission Time"')} AS submission_time, CAST(json_extract(value, '$."Stage IDs"') AS BIGINT[]) AS stage_ids,
         row_number() OVER (PARTITION BY log_id, {_long('$."Job ID"')} ORDER BY seq) AS nth
       FROM ev WHERE event = 'SparkListenerJobStart'),
s AS (SELECT * FROM js WHERE job_id IS NOT NULL AND nth = 1),
e AS (SELECT log_id, {_long('$."Job ID"')} AS job_id, {_long('$."Completion Time"')} AS completion_time,
        {_text('$."Job Result".Result')} AS result, row_number() OVER (PARTITION BY log_id, {_long('$."Job ID"')} ORDER BY seq DESC) AS nth
      FROM ev WHERE event = 'SparkListenerJobEnd'),
owned AS (SELECT t.*, (SELECT arg_max(s.job_id, s.seq) FROM s WHERE s.log_id = t.log_id AND s.seq < t.seq AND list_contains(s.stage_ids, t.stage_id)) AS job_id FROM t),
sums AS (SELECT log_id, job_id, count(*) AS tasks, sum(failed) AS failed, sum(run_ms) AS run_ms, sum(gc_ms) AS gc_ms FROM owned GROUP BY ALL)
SELECT s.log_id, s.job_id, description, submission_time, completion_time, result, completion_time - submission_time AS duration_ms,
  coalesce(tasks, 0)::BIGINT AS tasks, coalesce(failed, 0)::BIGINT AS tasks_failed, coalesce(run_ms, 0)::BIGINT AS run_ms, coalesce(gc_ms, 0)::BIGINT AS gc_ms
FROM s LEFT JOIN e ON e.log_id = s.log_id AND e.job_id = s.job_id AND e.nth = 1 LEFT JOIN sums ON sums.log_id = s.log_id AND sums.job_id = s.job_id
"""

CLUSTER_USE_BY_MINUTE = _LINES + _LIFETIME_CTES + f""",
r AS (SELECT * FROM (SELECT log_id, {_long('$."Task Info"."Launch Time"')} AS a, {_long('$."Task Info"."Finish Time"')} AS b
                     FROM ev WHERE event = 'SparkListenerTaskEnd') WHERE a < b),
m AS (SELECT log_id, a, b, unnest(range(a // 60000 * 60000, b, 60000)) AS m FROM r),
busy AS (SELECT log_id, m, sum(least(b, m + 60000) - greatest(a, m)) AS busy FROM m GROUP BY ALL),
instants AS (SELECT DISTINCT log_id, m, greatest(a, m) AS t FROM m),
peak AS (SELECT log_id, m, max(n) AS peak FROM (
           SELECT i.log_id, i.m, i.t, count(*) AS n FROM instants i JOIN m ON m.log_id = i.log_id AND m.m = i.m AND m.a <= i.t AND i.t < m.b GROUP BY ALL) GROUP BY ALL)
SELECT log_id, m AS minute_start, busy::BIGINT AS busy_ms, peak::BIGINT AS peak_tasks,
  coalesce((SELECT sum(coalesce(total_cores, 0)) FROM lifetime l WHERE l.log_id = busy.log_id AND add_time < m + 60000 AND (remove_time IS NULL OR remove_time >= m)), 0)::BIGINT AS cores
FROM busy JOIN peak USING (log_id, m)
"""

MEMORY_HEADROOM_REPORT = _TASKS + _PROPERTY_CTES + _CONFIG_CTES + f""",
peaks AS (SELECT log_id, max({_long('$."Task Executor Metrics".JVMHeapMemory')}) AS heap, max({_long('$."Task Executor Metrics".JVMOffHeapMemory')}) AS offheap,
            max({_long('$."Task Metrics"."Peak Execution Memory"')}) AS execution,
            count(*) FILTER ({_text('$."Task End Reason"."Class Name"')} = 'java.lang.OutOfMemoryError') AS oom
          FROM ev WHERE event = 'SparkListenerTaskEnd' GROUP BY log_id),
spill AS (SELECT log_id, sum(memory_spill_bytes + disk_spill_bytes) AS spill FROM t GROUP BY log_id),
setting AS (SELECT log_id, spark_executor_memory, regexp_extract(lower(trim(spark_executor_memory)), '^([0-9]+)([bkmgtp]?)b?$', ['n', 'unit']) AS s FROM config),
lim AS (SELECT log_id, spark_executor_memory, TRY_CAST(TRY_CAST(s.n AS HUGEINT) * (1024::HUGEINT ** (CASE s.unit WHEN '' THEN 2 ELSE position(s.unit IN 'bkmgtp') - 1 END))::HUGEINT AS BIGINT) AS limit_bytes FROM setting)
SELECT log_id, spark_executor_memory, limit_bytes, heap AS peak_heap_bytes, offheap AS peak_offheap_bytes, execution AS peak_execution_bytes,
  CASE WHEN limit_bytes <> 0 THEN heap / limit_bytes END AS heap_share, spill::BIGINT AS spill_bytes, oom AS oom_tasks
FROM peaks JOIN spill USING (log_id) LEFT JOIN lim USING (log_id)
"""

FAILURE_COST_REPORT = _ATTRIBUTED + f""",
x AS (SELECT log_id, seq, {_text('$."Task End Reason"."Class Name"')} AS error_class, {_long('$."Task Info"."Task ID"')} AS task_id,
        {_long('$."Task Info"."Partition ID"')} AS partition_id,
        greatest(coalesce({_long('$."Task Info"."Finish Time"')} - {_long('$."Task Info"."Launch Time"')}, 0), 0) AS ms
      FROM ev WHERE event = 'SparkListenerTaskEnd'),
y AS (SELECT a.log_id, a.seq, a.stage_id, a.exec, a.reason, a.failed, x.error_class, x.task_id, x.partition_id, x.ms FROM attributed a JOIN x USING (log_id, seq)),
again AS (SELECT DISTINCT f.log_id, f.seq FROM y f JOIN y l ON f.log_id = l.log_id AND f.stage_id = l.stage_id AND f.partition_id = l.partition_id
          WHERE f.failed = 1 AND l.seq > f.seq AND l.task_id <> f.task_id),
whole AS (SELECT log_id, sum(ms) AS all_ms FROM y GROUP BY log_id)
SELECT y.log_id, reason, error_class, count(*) AS tasks, count(DISTINCT stage_id) AS stages, count(DISTINCT exec) AS executors, sum(ms)::BIGINT AS lost_ms,
  CASE WHEN any_value(all_ms) <> 0 THEN sum(ms) / any_value(all_ms) END AS lost_share, count(again.seq) AS retried
FROM y JOIN whole USING (log_id) LEFT JOIN again ON again.log_id = y.log_id AND again.seq = y.seq
WHERE failed = 1 GROUP BY y.log_id, reason, error_class
"""

SLOW_HOSTS = _TASKS + """,
g AS (SELECT log_id, stage_id, stage_attempt_id, avg(run_ms) AS expected FROM t
      WHERE failed = 0 AND stage_id IS NOT NULL AND host IS NOT NULL GROUP BY ALL HAVING count(DISTINCT host) > 1)
SELECT host, count(DISTINCT t.log_id) AS logs, count(*) AS tasks, sum(run_ms)::BIGINT AS run_ms, sum(expected) AS expected_ms,
  CASE WHEN sum(expected) <> 0 THEN sum(run_ms) / sum(expected) END AS slowdown
FROM t JOIN g USING (log_id, stage_id, stage_attempt_id) WHERE failed = 0 AND host IS NOT NULL GROUP BY host
"""

# Time in which a task runs: what every task adds after all that started before it.
RUN_TIME_BREAKDOWN = _TASKS + _PROPERTY_CTES + _CONFIG_CTES + f""",
bounds AS (SELECT logs.log_id,
    (SELECT arg_min({{'at': {_long('$.Timestamp')}}}, seq) FROM ev WHERE ev.log_id = logs.log_id AND event = 'SparkListenerApplicationStart').at AS a,
    (SELECT arg_max({{'at': {_long('$.Timestamp')}}}, seq) FROM ev WHERE ev.log_id = logs.log_id AND event = 'SparkListenerApplicationEnd').at AS b FROM logs),
r AS (SELECT log_id, {_long('$."Task Info"."Launch Time"')} AS a, {_long('$."Task Info"."Finish Time"')} AS b FROM ev WHERE event = 'SparkListenerTaskEnd'),
spans AS (SELECT log_id, 'all' AS part, a, b FROM r WHERE a < b
         UNION ALL SELECT r.log_id, 'inside', greatest(r.a, p.a), least(r.b, p.b) FROM r JOIN bounds p USING (log_id) WHERE r.a < r.b AND p.a < p.b),
reach AS (SELECT *, max(b) OVER (PARTITION BY log_id, part ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM spans WHERE a < b),
used AS (SELECT log_id, part, sum(greatest(b - greatest(a, coalesce(before, a)), 0)) AS ms FROM reach GROUP BY ALL),
s AS (SELECT log_id, {", ".join(f"sum(coalesce({_long(path)}, 0)) AS {name}" for name, path in (
    ("run", '$."Task Metrics"."Executor Run Time"'), ("gc", '$."Task Metrics"."JVM GC Time"'), ("de", '$."Task Metrics"."Executor Deserialize Time"'),
    ("ser", '$."Task Metrics"."Result Serialization Time"'), ("waited", '$."Task Metrics"."Shuffle Read Metrics"."Fetch Wait Time"'),
    ("cpu", '$."Task Metrics"."Executor CPU Time"'), ("wr", '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Write Time"')))}
  FROM ev WHERE event = 'SparkListenerTaskEnd' GROUP BY log_id),
slots AS (SELECT log_id, sum(b - a) AS ms FROM r WHERE a < b GROUP BY log_id)
SELECT p.log_id, spark_serializer, spark_executor_memory, p.b - p.a AS wall_ms, coalesce(u.ms, 0)::BIGINT AS busy_ms,
  CASE WHEN p.b > p.a THEN p.b - p.a - coalesce(i.ms, 0) WHEN p.b <= p.a THEN 0 END::BIGINT AS idle_ms,
  coalesce(slots.ms, 0)::BIGINT AS slot_ms, coalesce(run, 0)::BIGINT AS run_ms, coalesce(gc, 0)::BIGINT AS gc_ms, coalesce(de, 0)::BIGINT AS deserialize_ms,
  coalesce(ser, 0)::BIGINT AS serialize_ms, coalesce(waited, 0)::BIGINT AS fetch_wait_ms, coalesce(cpu, 0) / 1e6 AS cpu_ms, coalesce(wr, 0) / 1e6 AS shuffle_write_ms
FROM bounds p LEFT JOIN used u ON u.log_id = p.log_id AND u.part = 'all' LEFT JOIN used i ON i.log_id = p.log_id AND i.part = 'inside'
  LEFT JOIN s ON s.log_id = p.log_id LEFT JOIN slots ON slots.log_id = p.log_id LEFT JOIN config ON config.log_id = p.log_id
"""
