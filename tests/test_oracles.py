"""Every query with a reference SQL statement returns the same rows as DuckDB running it.

The scale is ``sf0.001`` by default; set ``LINKRANK_ORACLE_SCALE=sf0.01`` for the larger tables.
"""

from __future__ import annotations

import os

import pytest

from linkrank import queries
from tests.conftest import assert_rows_match, duck_views

ORACLES = {
    'rank_edge_list_files_deferred_sinks': (queries.rank_edge_list_files_deferred_sinks, queries.EDGE_FILE_DEFERRED_RANKS_SQL),
    'rank_edge_list_files_folded_sources': (queries.rank_edge_list_files_folded_sources, queries.EDGE_FILE_FOLDED_RANKS_SQL),
    'variant_agreement': (queries.variant_agreement, queries.VARIANT_DIFFERENCES_SQL),
    'walk_rounds_sensitivity': (queries.walk_rounds_sensitivity, queries.WALK_ROUND_LIMITS_SQL),
    'compare_convergence': (queries.compare_convergence, queries.ALPHA_ERROR_CURVES_SQL),
    'alpha_rank_shift': (queries.alpha_rank_shift, queries.ALPHA_TOP_SHIFTS_SQL),
    'iteration_limit_sensitivity': (queries.iteration_limit_sensitivity, queries.CUTOFF_POSITIONS_SQL),
    'rank_edge_list_files': (queries.rank_edge_list_files, queries.EDGE_FILE_RANKS_SQL),
    'rank_positional_files_by_id': (queries.rank_positional_files_by_id, queries.POSITIONAL_FILE_RANKS_SQL),
    'rank_numbered_files_single_pass': (queries.rank_numbered_files_single_pass, queries.NUMBERED_FILE_ONE_PASS_SQL),
    'pagerank_deferred_sinks': (queries.pagerank_deferred_sinks, queries.DEFERRED_SINK_RANKS_SQL),
    'pagerank_folded_sources': (queries.pagerank_folded_sources, queries.FOLDED_SOURCE_RANKS_SQL),
    'validate_web_links': (queries.validated_links, queries.VALID_EDGES_SQL),
    'graph_size': (queries.graph_size, queries.GRAPH_SIZE_SQL),
    'node_set': (queries.node_set, queries.NODE_SIDES_SQL),
    'out_degrees': (queries.out_degrees, queries.OUT_DEGREES_SQL),
    'sink_nodes': (queries.sink_nodes, queries.SINK_NODES_SQL),
    'source_nodes': (queries.source_nodes, queries.SOURCE_NODES_SQL),
    'cap_graph': (queries.cap_graph, queries.CAPPED_EDGES_SQL),
    'drop_isolated': (queries.drop_isolated, queries.LINKED_DECLARED_IDS_SQL),
    'to_adjacency': (queries.to_adjacency, queries.ADJACENCY_ROWS_SQL),
    'to_edges': (queries.to_edges, queries.FLATTENED_ADJACENCY_SQL),
    'restrict_edges': (queries.restrict_edges, queries.WATCHED_OUT_EDGES_SQL),
    'graph_profile': (queries.graph_profile, queries.GRAPH_PROFILE_SQL),
    'degree_distribution': (queries.degree_distribution, queries.DEGREE_COUNTS_SQL),
    'initial_ranks': (queries.initial_ranks, queries.START_RANKS_SQL),
    'contributions': (queries.contributions, queries.FIRST_CONTRIBUTIONS_SQL),
    'folded_base': (queries.folded_base, queries.FOLDED_BASE_SQL),
    'merge_ranks': (queries.merge_ranks, queries.MERGED_START_RANKS_SQL),
    'pagerank_step': (queries.pagerank_step, queries.ONE_STEP_RANKS_SQL),
    'pagerank_single_pass': (queries.pagerank_single_pass, queries.SINGLE_PASS_RANKS_SQL),
    'pagerank': (queries.pagerank, queries.POWER_RANKS_SQL),
    'personalized_pagerank': (queries.personalized_pagerank, queries.PERSONALISED_RANKS_SQL),
    'top_ranked_pages': (queries.top_ranked_pages, queries.TOP_TEN_POWER_SQL),
    'rank_positions': (queries.rank_positions, queries.POWER_POSITIONS_SQL),
    'normalized_power_ranks': (queries.normalized_power_ranks, queries.NORMALISED_POWER_SQL),
    'rank_mass': (queries.rank_mass, queries.POWER_MASS_SQL),
    'capped_graph_rank': (queries.capped_graph_rank, queries.CAPPED_POWER_SQL),
    'alpha_sweep': (queries.alpha_sweep, queries.ALPHA_SWEEP_SQL),
    'watch_node_report': (queries.watch_node_report, queries.WATCHED_NODES_SQL),
    'rank_support_report': (queries.rank_support_report, queries.RANK_SUPPORT_SQL),
    'related_pages': (queries.related_pages, queries.RELATED_PAGES_SQL),
    'export_adjacency_file': (queries.export_adjacency_file, queries.ADJACENCY_FILE_LINES_SQL),
    'normalize_scores': (queries.normalize_scores, queries.RUN_SHARES_SQL),
    'sort_ranks': (queries.sort_ranks, queries.RUN_POSITIONS_SQL),
    'top_k': (queries.top_k, queries.RUN_TOP_TEN_SQL),
    'rank_delta': (queries.rank_delta, queries.RUN_DELTA_SQL),
    'max_error': (queries.max_error, queries.RUN_PAIR_ERRORS_SQL),
    'lookup_nodes': (queries.lookup_nodes, queries.WATCHED_SCORES_SQL),
    'restrict_ranks': (queries.restrict_ranks, queries.SINK_SCORES_SQL),
    'compare_rankings': (queries.compare_rankings, queries.BASELINE_TOP_SHIFTS_SQL),
    'write_ranks': (queries.write_ranks, queries.EXPORTED_BEST_FIRST_SQL),
    'write_ranks_by_id': (queries.write_ranks_by_id, queries.EXPORTED_BY_ID_SQL),
    'publish_run_ranks': (queries.publish_run_ranks, queries.PUBLISHED_SCORES_SQL),
    'log_convergence_traces': (queries.log_convergence_traces, queries.LOGGED_TRACES_SQL),
    'stream_log_traces': (queries.stream_log_traces, queries.LOGGED_TRACES_SQL),
    'logged_damping_check': (queries.logged_damping_check, queries.LOGGED_DECAY_SQL),
    'validate_runs': (queries.validate_runs, queries.RUN_CHECKS_SQL),
    'read_edge_list': (queries.read_edge_list, queries.EDGE_LIST_EDGES_SQL),
    'edge_list_parse_report': (queries.edge_list_parse_report, queries.EDGE_LIST_LINE_KINDS_SQL),
    'stream_edge_list_ingest': (queries.stream_edge_list_ingest, queries.STREAMED_EDGES_SQL),
    'read_rank_files': (queries.read_rank_files, queries.RANK_FILE_SCORES_SQL),
    'stream_rank_file_ingest': (queries.stream_rank_file_ingest, queries.RANK_FILE_SCORES_SQL),
    'rank_file_top_k': (queries.rank_file_top_k, queries.RANK_FILE_TOP_TEN_SQL),
    'sort_rank_files': (queries.sort_rank_files, queries.SORTED_WALK_FILES_SQL),
    'read_numbered_adjacency': (queries.read_numbered_adjacency, queries.NUMBERED_ADJACENCY_SQL),
    'read_adjacency': (queries.read_adjacency, queries.POSITIONAL_ADJACENCY_SQL),
    'number_adjacency_files': (queries.number_adjacency_files, queries.NUMBERED_FROM_POSITIONAL_SQL),
    'cross_format_check': (queries.cross_format_check, queries.CRAWL_EDGE_AGREEMENT_SQL),
    'stream_link_degrees': (queries.stream_link_degrees, queries.STREAMED_DEGREES_SQL),
    'run_log_summary': (queries.run_log_summary, queries.LOGGED_RUN_SUMMARY_SQL),
}

@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, os.environ.get("LINKRANK_ORACLE_SCALE", "sf0.001"))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    run, sql = ORACLES[name]
    df = run(spark, folder)
    got = [tuple(r) for r in df.collect()]
    con = duck_views(folder)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = [tuple(r) for r in rel.fetchall()]
    assert_rows_match(got, want)
