"""Reports, analyses and checks over a folder of input tables.

Datamart reports read the datamart rebuilt from the given fact and dimensions;
file reports read the decoded lines and the landing rows the staging rules produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import model
from railyard.operators import companies, graph, history, learn, quality, reports, star, trips
from railyard.plans import jobs
from railyard.plans.staging import cell_violations, clean_lines
from railyard.plans.store import Warehouse, new_root
from railyard.session import durable, read_table
from railyard.sources import manifest


def datamart(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given datamart columns, built from the fact columns and dimensions that they need."""
    snap = jobs.snapshot(spark, data_dir)
    return star.star_join(snap["shipment_fact"], snap, list(columns))


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows of the new files under the staging rules, made durable for the reports on them."""
    return durable(jobs.staged(spark, data_dir).landing)


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_fact")


def traffic_over_time(spark, data_dir):
    return reports.traffic_over_time(datamart(spark, data_dir, "shipment_date", "volume", "tariff", "wagon_km"))


def cargo_breakdown(spark, data_dir):
    return reports.cargo_breakdown(datamart(spark, data_dir, "wagon_type", "cargo_class", "volume"))


def top_sending_countries(spark, data_dir):
    return reports.top_sending_countries(datamart(spark, data_dir, "departure_country", "volume", "tariff"))


def top_receiving_countries(spark, data_dir):
    return reports.top_receiving_countries(datamart(spark, data_dir, "destination_country", "volume", "tariff"))


def filtered_report(spark, data_dir):
    return reports.filtered_report(datamart(spark, data_dir, "shipment_date", "volume", "tariff", "wagon_km", "cargo_class", "departure_country", "destination_country"))


def drill_down(spark, data_dir):
    return reports.drill_down(datamart(spark, data_dir, "departure_country", "departure_region", "departure_station_rus", "wagon_number", "volume"))


def country_flow_matrix(spark, data_dir):
    return reports.country_flow_matrix(datamart(spark, data_dir, "shipment_date", "departure_country", "destination_country", "volume"))


def station_corridor_volume(spark, data_dir):
    return reports.station_corridor_volume(datamart(spark, data_dir, "departure_station_rus_code", "destination_station_rus_code", "wagon_number", "volume"))


def transit_time_stats(spark, data_dir):
    return reports.transit_time_stats(datamart(spark, data_dir, "shipment_date", "arrival_date", "departure_country", "destination_country"))


def late_arrival_rate(spark, data_dir):
    return reports.late_arrival_rate(datamart(spark, data_dir, "shipment_date", "estimated_arrival_date", "arrival_date", "operator"))


def release_delay_by_station(spark, data_dir):
    return reports.release_delay_by_station(datamart(spark, data_dir, "arrival_date", "release_date", "destination_station_rus_code"))


def wagon_turnaround(spark, data_dir):
    return reports.wagon_turnaround(fact(spark, data_dir))


def wagons_en_route(spark, data_dir):
    return trips.wagons_en_route(fact(spark, data_dir))


def overlapping_wagon_trips(spark, data_dir):
    return trips.overlapping_wagon_trips(fact(spark, data_dir))


def empty_wagon_runs(spark, data_dir):
    columns = ["wagon_number", "shipment_date", "departure_station_rus_code", "destination_station_rus_code"]
    return trips.empty_wagon_runs(datamart(spark, data_dir, *columns))


def volume_completeness(spark, data_dir):
    return history.volume_completeness(landing(spark, data_dir), fact(spark, data_dir))


def month_over_month_growth(spark, data_dir):
    return reports.month_over_month_growth(datamart(spark, data_dir, "shipment_date", "departure_country", "volume"))


def tariff_per_wagon_km(spark, data_dir):
    return reports.tariff_per_wagon_km(datamart(spark, data_dir, "tariff", "wagon_km", "cargo_class", "transport_type"))


def transport_type_share(spark, data_dir):
    return reports.transport_type_share(datamart(spark, data_dir, "shipment_date", "transport_type", "volume"))


def top_cargo_per_region(spark, data_dir):
    return reports.top_cargo_per_region(datamart(spark, data_dir, "departure_region", "cargo_code", "volume"))


def operator_market_share(spark, data_dir):
    return reports.operator_market_share(datamart(spark, data_dir, "shipment_date", "operator", "volume"))


def sender_running_volume(spark, data_dir):
    return reports.sender_running_volume(fact(spark, data_dir))


def owner_fleet_usage(spark, data_dir):
    return reports.owner_fleet_usage(datamart(spark, data_dir, "shipment_date", "wagon_owner", "wagon_number", "wagon_km"))


def approx_distinct_wagons(spark, data_dir):
    return reports.approx_distinct_wagons(datamart(spark, data_dir, "shipment_date", "wagon_number"))


def approx_transit_quantiles(spark, data_dir):
    return reports.approx_transit_quantiles(datamart(spark, data_dir, "shipment_date", "arrival_date", "departure_country"))


def heavy_hitter_stations(spark, data_dir):
    return reports.heavy_hitter_stations(datamart(spark, data_dir, "departure_station_rus_code"))


def check_unique_keys(spark, data_dir):
    return quality.check_unique_keys(jobs.snapshot(spark, data_dir))


def check_fact_references(spark, data_dir):
    snap = jobs.snapshot(spark, data_dir)
    return quality.check_fact_references(snap["shipment_fact"], snap)


def check_domains(spark, data_dir):
    """Bad cells of every loadable file, grouped by value (NULL tokens removed first).

    The lines of the files that hold them go to a warehouse's quarantine.
    """
    lines = jobs.lines(spark, data_dir)
    loadable = manifest.loadable_files(jobs.files(spark, data_dir))
    found = cell_violations(clean_lines(lines, loadable))
    wh = Warehouse(spark, new_root(spark))
    failing = found.select("file_id").distinct().withColumn("reason", F.lit("bad_cells"))
    wh.append("quarantine", lines.join(failing, "file_id"))
    wh.commit()
    return found


def data_quality_profile(spark, data_dir):
    return quality.data_quality_profile(jobs.lines(spark, data_dir))


def duplicate_report(spark, data_dir):
    return quality.duplicate_report(manifest.loadable_files(jobs.files(spark, data_dir)), jobs.lines(spark, data_dir))


def cargo_name_variants(spark, data_dir):
    return quality.cargo_name_variants(read_table(spark, data_dir, "freight_rows"))


def cargo_name_history(spark, data_dir):
    return quality.cargo_name_history(landing(spark, data_dir))


def fact_file_overlap(spark, data_dir):
    return quality.fact_file_overlap(landing(spark, data_dir), fact(spark, data_dir))


def new_counterparties(spark, data_dir):
    dims = jobs.dimensions(spark, data_dir)
    return quality.new_counterparties(landing(spark, data_dir), dims["sender_dim"], dims["consignee_dim"])


def file_arrival_lag(spark, data_dir):
    return quality.file_arrival_lag(landing(spark, data_dir))


def tariff_outliers(spark, data_dir):
    return quality.tariff_outliers(fact(spark, data_dir))


def station_network_components(spark, data_dir):
    return graph.connected_components(graph.station_edges(datamart(spark, data_dir, "departure_station_rus_code", "destination_station_rus_code")))


def station_flow_rank(spark, data_dir):
    return graph.page_rank(graph.station_edges(datamart(spark, data_dir, "departure_station_rus_code", "destination_station_rus_code")))


def transit_days_model(spark, data_dir):
    """Fit the transit-time model on arrived shipments and score the open ones."""
    mart = datamart(spark, data_dir, "id", "shipment_date", "arrival_date", *learn.CATEGORIES[:-1])
    return learn.score_open_shipments(learn.fit_transit_model(mart), mart)


def volume_forecast(spark, data_dir):
    return learn.forecast_volume(learn.monthly_volume(datamart(spark, data_dir, "shipment_date", "departure_country", "volume")))


def company_registry(spark, data_dir):
    dims = jobs.dimensions(spark, data_dir)
    return companies.company_registry([landing(spark, data_dir), *(dims[name] for name in ("sender_dim", "consignee_dim", "wagon_dim"))]).select(
        "okpo", "name", "spellings", "roles"
    )
