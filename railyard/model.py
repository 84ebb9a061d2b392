"""Data model of the freight warehouse: column lists, types, header labels and table specs.

Every other module reads its column names and keys from here, so the rail model is
one set of specifications and the operators stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Business columns of a shipment file, in landing-table order.
CELL_COLUMNS = [
    "shipment_date",
    "wagon_number",
    "container_number",
    "document_number",
    "shipment_category",
    "cargo_class",
    "estimated_arrival_date",
    "tonnage_type",
    "arrival_date",
    "release_date",
    "transport_type",
    "cargo_code",
    "cargo_name",
    "departure_country",
    "departure_station_sng",
    "departure_station_sng_code",
    "departure_region",
    "departure_railway",
    "departure_station_rus",
    "departure_station_rus_code",
    "sender",
    "sender_okpo",
    "destination_country",
    "destination_region",
    "destination_railway",
    "destination_station_rus",
    "destination_station_rus_code",
    "destination_station_sng",
    "destination_station_sng_code",
    "receiver",
    "receiver_okpo",
    "wagon_type_group",
    "wagon_type",
    "payer",
    "wagon_owner",
    "renter",
    "operator",
    "wagon_km",
    "volume",
    "tariff",
]

LINEAGE_COLUMNS = ["load_dttm", "source_file_name"]
LANDING_COLUMNS = CELL_COLUMNS + LINEAGE_COLUMNS

# Russian column labels used in shipment files, paired with the column each one fills.
# Files may use either these labels or the English names; matching is exact.
RUSSIAN_HEADERS = {
    "Дата отправления": "shipment_date",
    "Номер вагона": "wagon_number",
    "Номер контейнера": "container_number",
    "Номер документа": "document_number",
    "Категория отправки": "shipment_category",
    "Класс груза": "cargo_class",
    "Прогнозная дата прибытия": "estimated_arrival_date",
    "Тоннажность": "tonnage_type",
    "Дата прибытия": "arrival_date",
    "Дата раскредитования": "release_date",
    "Вид перевозки": "transport_type",
    "Код груза": "cargo_code",
    "Груз": "cargo_name",
    "Государство отправления": "departure_country",
    "Станция отправления СНГ": "departure_station_sng",
    "Код станции отправления СНГ": "departure_station_sng_code",
    "Область отправления": "departure_region",
    "Дорога отправления": "departure_railway",
    "Станция отправления РФ": "departure_station_rus",
    "Код станции отправления РФ": "departure_station_rus_code",
    "Грузоотправитель": "sender",
    "Грузоотправитель (ОКПО)": "sender_okpo",
    "Государство назначения": "destination_country",
    "Область назначения": "destination_region",
    "Дорога назначения": "destination_railway",
    "Станция назначения РФ": "destination_station_rus",
    "Код станции назначения РФ": "destination_station_rus_code",
    "Станция назначения СНГ": "destination_station_sng",
    "Код станции назначения СНГ": "destination_station_sng_code",
    "Грузополучатель": "receiver",
    "Грузополучатель (ОКПО)": "receiver_okpo",
    "Род вагона": "wagon_type_group",
    "Тип вагона": "wagon_type",
    "Плательщик": "payer",
    "Собственник": "wagon_owner",
    "Арендатор": "renter",
    "Оператор": "operator",
    "Вагоно-км": "wagon_km",
    "Объем": "volume",
    "Тариф": "tariff",
}
RUSSIAN_BY_ENGLISH = {en: ru for ru, en in RUSSIAN_HEADERS.items()}

DATE_COLUMNS = ["shipment_date", "estimated_arrival_date", "arrival_date", "release_date"]
LONG_COLUMNS = [
    "wagon_number",
    "cargo_code",
    "departure_station_sng_code",
    "departure_station_rus_code",
    "destination_station_rus_code",
    "destination_station_sng_code",
    "wagon_km",
    "tariff",
]
SHORT_COLUMNS = ["cargo_class"]
INTEGER_COLUMNS = LONG_COLUMNS + SHORT_COLUMNS
DECIMAL_COLUMNS = ["volume"]
VOLUME_TYPE = T.DecimalType(10, 2)

# Longest text, in characters, that each bounded column accepts.
LENGTH_LIMITS = {
    "departure_railway": 10,
    "destination_railway": 10,
    "transport_type": 15,
    "wagon_type": 100,
    "shipment_category": 60,
    "tonnage_type": 60,
    "departure_country": 60,
    "destination_country": 60,
    "departure_station_sng": 60,
    "departure_station_rus": 60,
    "destination_station_rus": 60,
    "destination_station_sng": 60,
    "departure_region": 60,
    "destination_region": 60,
    "sender_okpo": 60,
    "wagon_type_group": 60,
}

# Cell values that mean "no value"; a single space also does, in workbooks only.
NULL_TOKENS = ["", "NA", "N/A", "NULL"]
WORKBOOK_NULL_TOKENS = NULL_TOKENS + [" "]
WORKBOOK_SUFFIXES = [".xlsb", ".xlsx", ".xls"]
LOADABLE_SUFFIXES = [".xlsb", ".xlsx", ".xls", ".csv"]
DEFAULT_DROP_FOLDER = "/data/incoming/"


def cell_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in LONG_COLUMNS:
        return T.LongType()
    if name in SHORT_COLUMNS:
        return T.ShortType()
    if name in DECIMAL_COLUMNS:
        return VOLUME_TYPE
    return T.StringType()


LANDING_SCHEMA = T.StructType(
    [T.StructField(c, cell_type(c)) for c in CELL_COLUMNS]
    + [T.StructField("load_dttm", T.TimestampNTZType()), T.StructField("source_file_name", T.StringType())]
)
RAW_CELLS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS])

# Shipment key of the fact and the datamart; it includes two measures.
FACT_KEY = ["shipment_date", "wagon_number", "container_number", "document_number", "volume", "tariff"]


@dataclass(frozen=True)
class DimensionSpec:
    """One SCD type 1 dimension: surrogate id, natural key, overwritten attributes, lookup rule."""

    name: str
    id_col: str
    columns: list[str]
    key: list[str]
    attributes: list[str]
    lookup_plain: list[str] = field(default_factory=list)
    lookup_null_safe: list[str] = field(default_factory=list)

    @property
    def table_columns(self) -> list[str]:
        return [self.id_col] + self.columns + LINEAGE_COLUMNS

    @property
    def history_name(self) -> str:
        """The table of this dimension's attribute versions."""
        return self.name.replace("_dim", "_history")


WAGON = DimensionSpec(
    name="wagon_dim",
    id_col="wagon_id",
    columns=["wagon_type_group", "wagon_type", "wagon_owner", "renter", "operator"],
    key=["wagon_type", "wagon_owner", "renter", "operator"],
    attributes=["wagon_type_group"],
    lookup_null_safe=["wagon_type", "wagon_owner", "renter", "operator"],
)

SENDER = DimensionSpec(
    name="sender_dim",
    id_col="sender_id",
    columns=[
        "departure_station_sng_code",
        "departure_railway",
        "departure_country",
        "departure_station_sng",
        "departure_region",
        "departure_station_rus",
        "departure_station_rus_code",
        "sender",
        "sender_okpo",
        "payer",
    ],
    key=["departure_country", "sender", "sender_okpo", "payer", "departure_station_rus", "departure_station_sng"],
    attributes=["departure_station_sng_code", "departure_railway", "departure_region", "departure_station_rus_code"],
    lookup_plain=[
        "departure_country",
        "departure_station_sng_code",
        "departure_station_rus_code",
        "sender_okpo",
        "payer",
    ],
    lookup_null_safe=["sender"],
)

CONSIGNEE = DimensionSpec(
    name="consignee_dim",
    id_col="consignee_id",
    columns=[
        "destination_country",
        "destination_region",
        "destination_railway",
        "destination_station_rus",
        "destination_station_rus_code",
        "destination_station_sng",
        "destination_station_sng_code",
        "receiver",
        "receiver_okpo",
    ],
    key=["destination_country", "receiver", "receiver_okpo", "destination_station_rus", "destination_station_sng"],
    attributes=[
        "destination_region",
        "destination_railway",
        "destination_station_rus_code",
        "destination_station_sng_code",
    ],
    lookup_plain=[
        "receiver_okpo",
        "destination_station_rus_code",
        "destination_station_sng_code",
        "destination_country",
    ],
)

CARGO = DimensionSpec(
    name="cargo_dim",
    id_col="cargo_id",
    columns=["cargo_code", "cargo_name"],
    key=["cargo_code"],
    attributes=["cargo_name"],
    lookup_plain=["cargo_code"],
)

DIMENSIONS = [WAGON, SENDER, CONSIGNEE, CARGO]

FACT_COLUMNS = [
    "shipment_id",
    "shipment_date",
    "wagon_number",
    "container_number",
    "document_number",
    "shipment_category",
    "cargo_class",
    "estimated_arrival_date",
    "arrival_date",
    "release_date",
    "transport_type",
    "cargo_id",
    "sender_id",
    "wagon_id",
    "consignee_id",
    "wagon_km",
    "volume",
    "tariff",
    "load_dttm",
    "source_file_name",
]
FACT_UPDATE_COLUMNS = [c for c in FACT_COLUMNS if c not in FACT_KEY and c != "shipment_id"]

# Datamart: the fact's own columns, then each dimension's descriptive block.
DATAMART_FACT_COLUMNS = [
    "shipment_date",
    "wagon_number",
    "container_number",
    "document_number",
    "shipment_category",
    "cargo_class",
    "estimated_arrival_date",
    "arrival_date",
    "release_date",
    "transport_type",
    "wagon_km",
    "volume",
    "tariff",
    "load_dttm",
]
DATAMART_BLOCKS = [
    (SENDER, SENDER.columns),
    (WAGON, WAGON.columns),
    (CONSIGNEE, CONSIGNEE.columns),
    (CARGO, CARGO.columns),
]
DATAMART_COLUMNS = ["id"] + DATAMART_FACT_COLUMNS + [c for _, cols in DATAMART_BLOCKS for c in cols]

LOAD_LOG_COLUMNS = [
    "log_id",
    "load_ts",
    "source_table",
    "target_table",
    "file_name",
    "rows_inserted",
    "status",
    "error_message",
]
LEDGER_COLUMNS = ["message_id", "filename", "file_size", "processed_at"]
