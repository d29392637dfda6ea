"""Every analysis returns a fixed output schema: column names, order and Spark types."""

from __future__ import annotations

import pytest

from cobalt.plans import graph, ledger, streams, trips

SCHEMAS = [
    (trips.trip_count, "trip_count bigint"),
    (trips.costly_short_daily, "trip_date string, trip_count bigint"),
    (trips.costly_short_daily_full_days, "trip_date string, trip_count bigint"),
    (trips.daily_counts, "trip_date date, trip_count bigint"),
    (trips.with_zones, "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, Pickup_Borough string, Pickup_Zone string, Pickup_service_zone string, Dropoff_Borough string, Dropoff_Zone string, Dropoff_service_zone string"),
    (trips.routes, "tpep_pickup_datetime timestamp, route string, Month int, Pickup_Borough string, Dropoff_Borough string"),
    (trips.route_tips, "Month int, route string, total_tip_amount double, total_passenger_count double, average_tip_per_passenger double"),
    (trips.route_tips_year_month, "pickup_month string, route string, total_tip_amount double, total_passenger_count double, average_tip_per_passenger double"),
    (trips.zero_tip_routes, "Month int, route string, total_tip_amount double, total_passenger_count double, average_tip_per_passenger double"),
    (trips.top_tip_routes, "Month int, route string, total_tip_amount double, total_passenger_count double, average_tip_per_passenger double"),
    (trips.top_tip_routes_by_month, "Month int, rank int, route string, average_tip_per_passenger double"),
    (trips.validation_report, "rule string, row_count bigint"),
    (trips.clean_load, "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double"),
    (trips.dedup, "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double"),
    (trips.unknown_zones, "side string, location_id int, trip_count bigint"),
    (trips.invalid_durations, "pickup_month string, kind string, trip_count bigint"),
    (trips.top_pickup_zones, "rank int, PULocationID int, trip_count bigint, share double"),
    (trips.fare_quantiles_approx, "Month int, fare_p50 double, fare_p90 double, trip_count bigint"),
    (trips.zone_pair_counts, "PULocationID int, DOLocationID int, trip_count bigint, total_fare double, total_tip double, avg_distance double"),
    (ledger.schema, "table_name string, column_name string, position int, data_type string"),
    (ledger.top_miners, "miner string, total_size bigint"),
    (ledger.block_dates, "timestamp bigint, formatted_date string"),
    (ledger.join_count, "joined_count bigint"),
    (ledger.daily_activity, "formatted_date string, block_count bigint, unique_senders_count_number bigint"),
    (ledger.daily_fees, "formatted_date string, total_transaction_fee double, block_count bigint"),
    (ledger.daily_series, "formatted_date string, measure string, value double"),
    (ledger.blocks_upsert, "number bigint, hash string, miner string, difficulty decimal(38,0), size bigint, gas_limit bigint, gas_used bigint, timestamp bigint, transaction_count bigint"),
    (ledger.transactions_upsert, "hash string, nonce bigint, block_hash string, block_number bigint, transaction_index bigint, from_address string, to_address string, value decimal(38,0), gas bigint, gas_price bigint, input string, block_timestamp bigint"),
    (ledger.orphan_transactions, "hash string, block_hash string, block_number bigint, block_timestamp bigint"),
    (ledger.block_tx_count_check, "number bigint, hash string, declared bigint, found bigint"),
    (ledger.value_histogram, "magnitude int, tx_count bigint, total_value decimal(38,0)"),
    (ledger.gas_price_histogram, "band_gwei bigint, tx_count bigint"),
    (ledger.monthly_compare, "month string, transaction_count bigint, unique_senders bigint, total_fee double, transaction_change bigint"),
    (ledger.daily_senders_approx, "formatted_date string, transaction_count bigint, approx_senders bigint"),
    (ledger.top_senders, "rank int, from_address string, tx_count bigint"),
    (ledger.miner_fees, "rank int, miner string, total_fee double, tx_count bigint"),
    (ledger.miner_daily_share, "formatted_date string, miner string, blocks bigint, share double"),
    (trips.fleet_compare, "pickup_month string, Borough string, yellow_count bigint, green_count bigint, yellow_revenue double, green_revenue double, green_share double"),
    (trips.fare_estimates, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, fare_amount double, expected_fare double"),
    (ledger.account_flows, "account string, sent_wei decimal(38,0), received_wei decimal(38,0), net_wei decimal(38,0), sent_count bigint, received_count bigint"),
    (ledger.funds_trace, "account string, block_number bigint, transaction_index bigint"),
    (graph.distance_maps, "id int, distances map<int,int>"),
    (streams.stream_host_sessions, "hostname string, session_start timestamp, session_end timestamp, request_count bigint"),
    (trips.peak_underway, "PULocationID int, day date, peak_trips bigint, peak_start timestamp"),
    (trips.demand_forecast, "PULocationID int, pickup_hour timestamp, expected_trips double, actual_trips bigint"),
    (ledger.payment_origins, "hash string, sender string, value decimal(38,0), previous_hash string, previous_value decimal(38,0), rest_seconds bigint"),
    (ledger.sender_retention, "month string, later_month string, senders bigint, returning_senders bigint"),
    (ledger.account_clustering, "account string, partner_count bigint, triangle_count bigint, clustering double"),
    (graph.quickest_routes, "src int, dst int, seconds double, path array<int>"),
    (graph.landmark_distances, "id int, hops_to_1 int, hops_to_82 int, hops_to_161 int"),
    (streams.stream_failure_bursts, "hostname string, first_failure timestamp, success_time timestamp, success_idx bigint, failure_count bigint"),
    (streams.stream_pages_before_errors, "url string, request_count bigint, followed_count bigint, followed_share double"),
    (streams.stream_shared_paths, "path string, page_count int, visit_count bigint"),
    (graph.edge_count, "edge_count bigint"),
    (graph.vertices, "id int, Borough string, Zone string, service_zone string"),
    (graph.edges, "src int, dst int"),
    (graph.triplets, "src string, edge string, dst string"),
    (graph.same_area_edges, "id(src) int, id(dst) int, Borough string, service_zone string"),
    (graph.same_area_count, "same_area_count bigint"),
    (graph.shortest_paths, "id_to_1 string, shortest_distance int"),
    (graph.pagerank, "id int, pagerank double"),
    (graph.pagerank_top, "id int, pagerank double"),
    (graph.degree_table, "id int, in_degree bigint, out_degree bigint"),
    (graph.weighted_edges, "src int, dst int, trip_count bigint"),
    (graph.hops_to_landmarks, "id int, landmark int, distance int"),
    (graph.dangling_edges, "src int, dst int, trip_count bigint"),
    (graph.top_degree_zones, "rank int, id int, Zone string, in_degree bigint, out_degree bigint"),
    (streams.stream_records, "log_entry string, timestamp timestamp"),
    (streams.stream_watermarked, "log_entry string, timestamp timestamp"),
    (streams.stream_parsed, "log_entry string, timestamp timestamp, idx string, hostname string, time string, method string, url string, responsecode string, bytes string"),
    (streams.stream_match_counts, "window_start timestamp, window_end timestamp, gif_count bigint"),
    (streams.stream_host_bytes, "window_start timestamp, window_end timestamp, hostname string, total_bytes bigint"),
    (streams.stream_host_successes, "hostname string, correct_count bigint"),
    (streams.stream_match_counts_watermarked, "window_start timestamp, window_end timestamp, gif_count bigint"),
    (streams.stream_parsed_archive, "log_entry string, timestamp timestamp, idx string, hostname string, time string, method string, url string, responsecode string, bytes string"),
    (streams.stream_requests_per_host_window, "window_start timestamp, window_end timestamp, hostname string, request_count bigint"),
    (streams.stream_status_code_top, "window_start timestamp, window_end timestamp, rank int, responsecode string, request_count bigint"),
    (streams.stream_rate_anomalies, "window_start timestamp, window_end timestamp, hostname string, request_count bigint"),
    (streams.stream_regex_parse, "idx bigint, hostname string, request_time timestamp, method string, url string, responsecode int, bytes bigint, arrival timestamp"),
    (streams.stream_event_time_counts, "window_start timestamp, window_end timestamp, request_count bigint"),
    (streams.stream_late_records, "arrival_hour timestamp, record_count bigint, late_count bigint, max_delay_seconds double"),
    (streams.stream_distinct_hosts_approx, "window_start timestamp, window_end timestamp, request_count bigint, approx_hosts bigint"),
    (streams.stream_rate_baseline_anomalies, "hostname string, window_start timestamp, request_count bigint, mean_count double, std_count double"),
    (streams.stream_window_top_hosts_watermarked, "window_start timestamp, window_end timestamp, rank int, hostname string, total_bytes bigint"),
    (streams.stream_window_top_hosts, "window_start timestamp, window_end timestamp, rank int, hostname string, total_bytes bigint"),
    (streams.stream_host_bytes_watermarked, "window_start timestamp, window_end timestamp, hostname string, total_bytes bigint"),
    (streams.stream_line_dedup, "value string, timestamp timestamp"),
]


@pytest.mark.parametrize("query, columns", SCHEMAS, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in SCHEMAS])
def test_output_schema(spark, sf_small, query, columns):
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in query(spark, sf_small).schema.fields)
    assert got == columns
