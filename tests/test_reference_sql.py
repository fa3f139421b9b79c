"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import duckdb
import pytest

from conftest import norm
from traceframe.plans import events, export, reports, scoring, sessions, state, transcripts

CASES = [
    ("hook_event_counts", events.hook_event_counts, events.HOOK_EVENT_COUNTS_SQL),
    ("main_agent_events", events.main_agent_events, events.MAIN_AGENT_EVENTS_SQL),
    ("valid_stops", events.valid_stops, events.VALID_STOPS_SQL),
    ("path_basename", events.path_basename, events.PATH_BASENAME_SQL),
    ("ingestion_policy", events.ingestion_policy, events.INGESTION_POLICY_SQL),
    ("parse_feedback_args", scoring.parse_feedback_args, scoring.PARSE_FEEDBACK_ARGS_SQL),
    ("feedback_commands", events.feedback_commands, events.FEEDBACK_COMMANDS_SQL),
    ("turn_lifecycle", events.turn_lifecycle, events.TURN_LIFECYCLE_SQL),
    ("last_substantive", events.last_substantive, events.LAST_SUBSTANTIVE_SQL),
    ("active_by_cwd", events.active_by_cwd, events.ACTIVE_BY_CWD_SQL),
    ("tool_durations", events.tool_durations, events.TOOL_DURATIONS_SQL),
    ("session_state", events.session_state, events.SESSION_STATE_SQL),
    ("transcript_ingest", transcripts.transcript_ingest, transcripts.TRANSCRIPT_INGEST_SQL),
    ("message_classification", transcripts.message_classification, transcripts.MESSAGE_CLASSIFICATION_SQL),
    ("turn_boundaries", transcripts.turn_boundaries, transcripts.TURN_BOUNDARIES_SQL),
    ("generations", transcripts.generations, transcripts.GENERATIONS_SQL),
    ("turns", transcripts.turns, transcripts.TURNS_SQL),
    ("tool_calls", transcripts.tool_calls, transcripts.TOOL_CALLS_SQL),
    ("transcript_quarantine", transcripts.transcript_quarantine, transcripts.TRANSCRIPT_QUARANTINE_SQL),
    ("transcript_end_line", transcripts.transcript_end_line, transcripts.TRANSCRIPT_END_LINE_SQL),
    ("user_text", transcripts.user_text, transcripts.USER_TEXT_SQL),
    ("tool_result_text", transcripts.tool_result_text, transcripts.TOOL_RESULT_TEXT_SQL),
    ("last_turn", transcripts.last_turn, transcripts.LAST_TURN_SQL),
    ("session_usage_totals", transcripts.session_usage_totals, transcripts.SESSION_USAGE_TOTALS_SQL),
    ("strip_model_suffix", transcripts.strip_model_suffix, transcripts.STRIP_MODEL_SUFFIX_SQL),
    ("safe_watermark", transcripts.safe_watermark, transcripts.SAFE_WATERMARK_SQL),
    ("tools_per_generation", transcripts.tools_per_generation, transcripts.TOOLS_PER_GENERATION_SQL),
    ("hook_event_quarantine", events.hook_event_quarantine, events.HOOK_EVENT_QUARANTINE_SQL),
    ("session_entries", state.session_entries, state.SESSION_ENTRIES_SQL),
    ("session_prune", state.session_prune, state.SESSION_PRUNE_SQL),
    ("cwd_gc", state.cwd_gc, state.CWD_GC_SQL),
    ("incremental_lines", state.incremental_lines, state.INCREMENTAL_LINES_SQL),
    ("skip_to_end", state.skip_to_end, state.SKIP_TO_END_SQL),
    ("turn_numbers", state.turn_numbers, state.TURN_NUMBERS_SQL),
    ("next_checkpoint", state.next_checkpoint, state.NEXT_CHECKPOINT_SQL),
    ("session_progress", state.session_progress, state.SESSION_PROGRESS_SQL),
    ("feedback_targets", scoring.feedback_targets, scoring.FEEDBACK_TARGETS_SQL),
    ("score_upsert", scoring.score_upsert, scoring.SCORE_UPSERT_SQL),
    ("feedback_scoring", scoring.feedback_scoring, scoring.FEEDBACK_SCORING_SQL),
    ("feedback_trend", scoring.feedback_trend, scoring.FEEDBACK_TREND_SQL),
    ("session_feedback", scoring.session_feedback, scoring.SESSION_FEEDBACK_SQL),
    ("score_id", scoring.score_id, scoring.SCORE_ID_SQL),
    ("traced_sessions", events.traced_sessions, events.TRACED_SESSIONS_SQL),
    ("failure_summary", events.failure_summary, events.FAILURE_SUMMARY_SQL),
    ("trace_upsert", events.trace_upsert, events.TRACE_UPSERT_SQL),
    ("non_feedback_turns", transcripts.non_feedback_turns, transcripts.NON_FEEDBACK_TURNS_SQL),
    ("subagent_transcripts", sessions.subagent_transcripts, sessions.SUBAGENT_TRANSCRIPTS_SQL),
    ("subagent_usage", sessions.subagent_usage, sessions.SUBAGENT_USAGE_SQL),
    ("tool_spans", export.tool_spans, export.TOOL_SPANS_SQL),
    ("hook_event_ingest", events.hook_event_ingest, events.HOOK_EVENT_INGEST_SQL),
    ("compaction_spans", events.compaction_spans, events.COMPACTION_SPANS_SQL),
    ("usage_details", export.usage_details, export.USAGE_DETAILS_SQL),
    ("observation_names", export.observation_names, export.OBSERVATION_NAMES_SQL),
    ("tool_metadata", export.tool_metadata, export.TOOL_METADATA_SQL),
    ("trace_records", export.trace_records, export.TRACE_RECORDS_SQL),
    ("truncate_text", transcripts.truncate_text, transcripts.TRUNCATE_TEXT_SQL),
    ("classify_messages_legacy", transcripts.classify_messages_legacy, transcripts.CLASSIFY_MESSAGES_LEGACY_SQL),
    ("subagent_tree", transcripts.subagent_tree, transcripts.SUBAGENT_TREE_SQL),
    ("emission_order", export.emission_order, export.EMISSION_ORDER_SQL),
    ("session_catalog", sessions.session_catalog, sessions.SESSION_CATALOG_SQL),
    ("interrupted_turns", sessions.interrupted_turns, sessions.INTERRUPTED_TURNS_SQL),
    ("mask_fields", export.mask_fields, export.MASK_FIELDS_SQL),
    ("generation_metadata", export.generation_metadata, export.GENERATION_METADATA_SQL),
    ("subagent_spans", events.subagent_spans, events.SUBAGENT_SPANS_SQL),
    ("turn_latency", transcripts.turn_latency, transcripts.TURN_LATENCY_SQL),
    ("model_usage_daily", transcripts.model_usage_daily, transcripts.MODEL_USAGE_DAILY_SQL),
    ("turn_time_split", reports.turn_time_split, reports.TURN_TIME_SPLIT_SQL),
    ("compaction_effect", reports.compaction_effect, reports.COMPACTION_EFFECT_SQL),
    ("feedback_audit", reports.feedback_audit, reports.FEEDBACK_AUDIT_SQL),
    ("feedback_breakdown", reports.feedback_breakdown, reports.FEEDBACK_BREAKDOWN_SQL),
]
TABLES = ("transcript_lines", "hook_events", "feedback_invocations", "project_settings", "state_entries")


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, store, name, job, sql):
    root = f"{data_dir}/{store}"
    cols, expected = duck(root, sql)
    got = job(spark, root).select(*cols).collect()
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    have = sorted((tuple(norm(r[c]) for c in cols) for r in got), key=repr)
    assert have == want
