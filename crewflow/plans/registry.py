"""All named jobs by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewflow.plans import board, dispatch, intake, lifecycle, records, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "auto_assign": dispatch.auto_assign,
    "technician_skills": dispatch.technician_skills,
    "first_qualified": dispatch.first_qualified,
    "assignment_candidates": dispatch.assignment_candidates,
    "unmatched_jobs": dispatch.unmatched_jobs,
    "unmatched_skill_demand": dispatch.unmatched_skill_demand,
    "skill_coverage": dispatch.skill_coverage,
    "format_blocked_matches": dispatch.format_blocked_matches,
    "technician_load_after_assign": dispatch.technician_load_after_assign,
    "assign_outcomes": dispatch.assign_outcomes,
    "assign_outcomes_as_of": dispatch.assign_outcomes_as_of,
    "skill_first_available": dispatch.skill_first_available,
    "list_jobs": board.list_jobs,
    "list_technicians": board.list_technicians,
    "lookup_jobs": board.lookup_jobs,
    "assignable_jobs": board.assignable_jobs,
    "filter_jobs": board.filter_jobs,
    "unassigned_jobs": board.unassigned_jobs,
    "near_miss_jobs": board.near_miss_jobs,
    "near_miss_by_location": board.near_miss_by_location,
    "job_board": board.job_board,
    "technician_board": board.technician_board,
    "jobs_with_technician": board.jobs_with_technician,
    "technician_jobs": board.technician_jobs,
    "job_status_counts": board.job_status_counts,
    "jobs_by_customer": board.jobs_by_customer,
    "technician_options": board.technician_options,
    "namesake_technicians": board.namesake_technicians,
    "facet_values": board.facet_values,
    "facet_filter": board.facet_filter,
    "current_selections": board.current_selections,
    "user_visible_jobs": board.user_visible_jobs,
    "export_board_payloads": board.export_board_payloads,
    "load_captured_payloads": board.load_captured_payloads,
    "load_captured_technicians": board.load_captured_technicians,
    "validate_job_requests": intake.validate_job_requests,
    "validate_technician_requests": intake.validate_technician_requests,
    "allocate_job_ids": intake.allocate_job_ids,
    "duplicate_job_requests": intake.duplicate_job_requests,
    "double_submissions": intake.double_submissions,
    "job_intake": intake.job_intake,
    "technician_intake": intake.technician_intake,
    "distinct_commands": lifecycle.distinct_commands,
    "validate_commands": lifecycle.validate_commands,
    "command_volume_daily": lifecycle.command_volume_daily,
    "late_commands": lifecycle.late_commands,
    "start_jobs": lifecycle.start_jobs,
    "complete_jobs": lifecycle.complete_jobs,
    "cancel_jobs": lifecycle.cancel_jobs,
    "manual_assign": lifecycle.manual_assign,
    "reassign_jobs": lifecycle.reassign_jobs,
    "replay_final_jobs": lifecycle.replay_final_jobs,
    "replay_outcomes": lifecycle.replay_outcomes,
    "replay_code_summary": lifecycle.replay_code_summary,
    "job_cycle_times": lifecycle.job_cycle_times,
    "rejected_request_hotspots": lifecycle.rejected_request_hotspots,
    "rebuild_from_calls": lifecycle.rebuild_from_calls,
    "assignment_latency": lifecycle.assignment_latency,
    "merge_job_changes": records.merge_job_changes,
    "jobs_as_of": records.jobs_as_of,
    "invalid_transitions": records.invalid_transitions,
    "integrity_violations": records.integrity_violations,
    "latest_positions": records.latest_positions,
    "clean_positions": records.clean_positions,
    "silent_technicians": records.silent_technicians,
    "technician_travel_daily": records.technician_travel_daily,
    "map_view": records.map_view,
    "pending_backlog_daily": records.pending_backlog_daily,
    "jobs_history": records.jobs_history,
    "stream_assign": streams.stream_assign,
    "stream_assign_outcomes": streams.stream_assign_outcomes,
    "stream_current_selections": streams.stream_current_selections,
    "stream_latest_positions": streams.stream_latest_positions,
    "stream_merge_job_changes": streams.stream_merge_job_changes,
    "stream_job_intake": streams.stream_job_intake,
    "stream_lifecycle": streams.stream_lifecycle,
    "stream_near_miss": streams.stream_near_miss,
    "stream_late_commands": streams.stream_late_commands,
    "skill_token_variants": dispatch.skill_token_variants,
    "technician_job_counts": board.technician_job_counts,
    "replay_daily_outcomes": lifecycle.replay_daily_outcomes,
    "technician_utilisation_daily": lifecycle.technician_utilisation_daily,
    "balanced_assign": dispatch.balanced_assign,
    "nearest_assign": dispatch.nearest_assign,
    "autoroute": dispatch.autoroute,
    "standby_crew": dispatch.standby_crew,
    "spelling_suggestions": dispatch.spelling_suggestions,
    "site_visits": records.site_visits,
    "service_levels": lifecycle.service_levels,
    "locate_jobs": intake.locate_jobs,
    "demand_forecast": intake.demand_forecast,
    "stream_silence_alerts": streams.stream_silence_alerts,
}
