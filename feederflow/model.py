"""The grid data model: raw feeds, conformed entities and the columns that drive history.

Everything here is declarative configuration; the Spark jobs in ``operators`` read it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Landing columns every raw feed table ends with, in table order.
LANDING_COLUMNS = ("_rescued_data", "_source_file", "_ingested_at", "_batch_id")


# The common columns of each entity that feeds may deliver, and their types.
COMMON_COLUMNS: dict[str, dict[str, str]] = {
    "circuit": {
        "circuit_id": "string", "voltage_kv": "double", "max_hosting_capacity_mw": "double",
        "min_hosting_capacity_mw": "double", "hca_refresh_date": "date", "map_color": "string",
        "dg_connected_since_refresh": "double", "shape_length": "double", "notes": "string"},
    "installed_der": {
        "der_id": "string", "circuit_id": "string", "der_type_source": "string",
        "nameplate_rating_mw": "double", "technology_mix": "map<string,double>",
        "service_address": "string", "interconnection_cost": "double"},
    "planned_der": {
        "der_id": "string", "circuit_id": "string", "der_type_source": "string",
        "nameplate_rating_mw": "double", "inverter_nameplate_mw": "double",
        "planned_in_service_date": "date", "completion_date": "date", "project_status": "string",
        "status_rationale": "string", "queue_position": "string", "total_mw_for_substation": "double"},
}


@dataclass(frozen=True)
class FeedSpec:
    """One raw CSV feed as landed: its utility, entity, natural key and typed columns."""

    name: str
    utility: str
    entity: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    #: Common column of the entity: the feed column or columns that it is read from.
    mapping: dict[str, str | tuple]

    def read_as(self, kind: str) -> tuple[str, ...]:
        """The feed columns whose text is read as this type."""
        found = [c for name, c in self.mapping.items() if COMMON_COLUMNS[self.entity][name] == kind]
        return tuple(x for c in found for x in ((c,) if isinstance(c, str) else c))

    @property
    def numeric(self) -> tuple[str, ...]:
        technologies = [column for column, _ in self.mapping.get("technology_mix", ())]
        return self.read_as("double") + tuple(technologies)

    @property
    def dates(self) -> tuple[str, ...]:
        return self.read_as("date")

    @property
    def id_column(self) -> str:
        return self.keys[0]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.columns + LANDING_COLUMNS


# U1 installed DER technology columns and the canonical technology each one maps to,
# in the feed's column order.
TECHNOLOGY_COLUMNS = (
    ("SolarPV", "SOLAR"),
    ("EnergyStorageSystem", "STORAGE"),
    ("Wind", "WIND"),
    ("MicroTurbine", "MICRO_TURBINE"),
    ("SynchronousGenerator", "SYNCHRONOUS_GEN"),
    ("InductionGenerator", "INDUCTION_GEN"),
    ("FarmWaste", "FARM_WASTE"),
    ("FuelCell", "FUEL_CELL"),
    ("CombinedHeatandPower", "CHP"),
    ("GasTurbine", "NATURAL_GAS"),
    ("Hydro", "HYDRO"),
    ("InternalCombustionEngine", "ICE"),
    ("SteamTurbine", "STEAM"),
    ("Other", "OTHER"),
)

FEEDS: dict[str, FeedSpec] = {
    "u1_circuits": FeedSpec(
        "u1_circuits", "U1", "circuit",
        keys=("Circuits_Phase3_CIRCUIT", "NYHCPV_csv_NSECTION"),
        columns=("Circuits_Phase3_CIRCUIT", "NYHCPV_csv_NSECTION", "NYHCPV_csv_FVOLTAGE",
                 "NYHCPV_csv_FMAXHC", "NYHCPV_csv_FMINHC", "NYHCPV_csv_FHCADATE",
                 "NYHCPV_csv_NMAPCOLOR", "NYHCPV_csv_FNOTES", "Shape_Length"),
        mapping={
            "circuit_id": "Circuits_Phase3_CIRCUIT",
            "voltage_kv": "NYHCPV_csv_FVOLTAGE",
            "max_hosting_capacity_mw": "NYHCPV_csv_FMAXHC",
            "min_hosting_capacity_mw": "NYHCPV_csv_FMINHC",
            "hca_refresh_date": "NYHCPV_csv_FHCADATE",
            "map_color": "NYHCPV_csv_NMAPCOLOR",
            "shape_length": "Shape_Length",
            "notes": "NYHCPV_csv_FNOTES",
        },
    ),
    "u2_circuits": FeedSpec(
        "u2_circuits", "U2", "circuit",
        keys=("Master_CDF",),
        columns=("Master_CDF", "feeder_voltage", "feeder_max_hc", "feeder_min_hc",
                 "feeder_dg_connected_since_refresh", "hca_refresh_date", "color", "shape_length"),
        mapping={
            "circuit_id": "Master_CDF",
            "voltage_kv": "feeder_voltage",
            "max_hosting_capacity_mw": "feeder_max_hc",
            "min_hosting_capacity_mw": "feeder_min_hc",
            "hca_refresh_date": "hca_refresh_date",
            "map_color": "color",
            "dg_connected_since_refresh": "feeder_dg_connected_since_refresh",
            "shape_length": "shape_length",
        },
    ),
    "u1_installed_der": FeedSpec(
        "u1_installed_der", "U1", "installed_der",
        keys=("ProjectID",),
        columns=("ProjectID", "ProjectCircuitID", "ProjectType", "NamePlateRating",
                 "TotalChargesCESIR", "TotalChargesConstruction")
        + tuple(c for c, _ in TECHNOLOGY_COLUMNS) + ("Hybrid",),
        mapping={
            "der_id": "ProjectID",
            "circuit_id": "ProjectCircuitID",
            "der_type_source": "ProjectType",
            "nameplate_rating_mw": "NamePlateRating",
            "technology_mix": TECHNOLOGY_COLUMNS,
            "interconnection_cost": ("TotalChargesCESIR", "TotalChargesConstruction"),
        },
    ),
    "u2_installed_der": FeedSpec(
        "u2_installed_der", "U2", "installed_der",
        keys=("DER_ID",),
        columns=("DER_ID", "DER_INTERCONNECTION_LOCATION", "DER_TYPE", "DER_NAMEPLATE_RATING",
                 "INTERCONNECTION_COST", "SERVICE_STREET_ADDRESS"),
        mapping={
            "der_id": "DER_ID",
            "circuit_id": "DER_INTERCONNECTION_LOCATION",
            "der_type_source": "DER_TYPE",
            "nameplate_rating_mw": "DER_NAMEPLATE_RATING",
            "service_address": "SERVICE_STREET_ADDRESS",
            "interconnection_cost": "INTERCONNECTION_COST",
        },
    ),
    "u1_planned_der": FeedSpec(
        "u1_planned_der", "U1", "planned_der",
        keys=("ProjectID",),
        columns=("ProjectID", "ProjectCircuitID", "ProjectType", "NamePlateRating",
                 "InServiceDate", "CompletionDate", "ProjectStatus"),
        mapping={
            "der_id": "ProjectID",
            "circuit_id": "ProjectCircuitID",
            "der_type_source": "ProjectType",
            "nameplate_rating_mw": "NamePlateRating",
            "planned_in_service_date": "InServiceDate",
            "completion_date": "CompletionDate",
            "project_status": "ProjectStatus",
        },
    ),
    "u2_planned_der": FeedSpec(
        "u2_planned_der", "U2", "planned_der",
        keys=("INTERCONNECTION_QUEUE_REQUEST_ID",),
        columns=("INTERCONNECTION_QUEUE_REQUEST_ID", "DER_INTERCONNECTION_LOCATION", "DER_TYPE",
                 "DER_NAMEPLATE_RATING", "INVERTER_NAMEPLATE_RATING", "TOTAL_MW_FOR_SUBSTATION",
                 "PLANNED_INSTALLATION_DATE", "DER_STATUS", "DER_STATUS_RATIONALE",
                 "INTERCONNECTION_QUEUE_POSITION"),
        mapping={
            "der_id": "INTERCONNECTION_QUEUE_REQUEST_ID",
            "circuit_id": "DER_INTERCONNECTION_LOCATION",
            "der_type_source": "DER_TYPE",
            "nameplate_rating_mw": "DER_NAMEPLATE_RATING",
            "inverter_nameplate_mw": "INVERTER_NAMEPLATE_RATING",
            "planned_in_service_date": "PLANNED_INSTALLATION_DATE",
            "project_status": "DER_STATUS",
            "status_rationale": "DER_STATUS_RATIONALE",
            "queue_position": "INTERCONNECTION_QUEUE_POSITION",
            "total_mw_for_substation": "TOTAL_MW_FOR_SUBSTATION",
        },
    ),
}

FEED_NAMES = tuple(FEEDS)
DER_FEEDS = ("u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der")

DEFAULT_DER_TYPE = "OTHER"

# Conformed entity columns, in table order.
LINEAGE = ("source_file", "load_batch_id", "_ingested_at")
HISTORY_COLUMNS = ("effective_from", "effective_to", "is_current", "row_hash")

CIRCUIT_COLUMNS = (
    "circuit_bk", "source_utility", "circuit_id", "voltage_kv", "max_hosting_capacity_mw",
    "min_hosting_capacity_mw", "hca_refresh_date", "map_color", "dg_connected_since_refresh",
    "shape_length", "segment_count", "notes") + LINEAGE
INSTALLED_COLUMNS = (
    "der_bk", "source_utility", "der_id", "circuit_id", "has_valid_circuit_link", "der_type",
    "der_type_source", "nameplate_rating_mw", "technology_mix", "service_address",
    "interconnection_cost") + LINEAGE
PLANNED_COLUMNS = (
    "der_bk", "source_utility", "der_id", "circuit_id", "has_valid_circuit_link", "der_type",
    "der_type_source", "nameplate_rating_mw", "inverter_nameplate_mw", "planned_in_service_date",
    "completion_date", "project_status", "status_rationale", "queue_position",
    "total_mw_for_substation") + LINEAGE

# Columns whose change opens a new history version.
CIRCUIT_TRACKED = (
    "voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw", "hca_refresh_date",
    "map_color", "dg_connected_since_refresh", "shape_length", "segment_count", "notes")
INSTALLED_TRACKED = ("circuit_id", "der_type", "nameplate_rating_mw", "service_address",
                     "interconnection_cost")
PLANNED_TRACKED = ("circuit_id", "der_type", "nameplate_rating_mw", "inverter_nameplate_mw",
                   "planned_in_service_date", "completion_date", "project_status",
                   "status_rationale", "queue_position", "total_mw_for_substation")


@dataclass(frozen=True)
class EntitySpec:
    """A conformed entity with Type 2 history."""

    name: str
    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    capacity_column: str

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.columns + HISTORY_COLUMNS


ENTITIES: dict[str, EntitySpec] = {
    "circuit": EntitySpec("circuit", "circuit_bk", CIRCUIT_COLUMNS, CIRCUIT_TRACKED,
                          "max_hosting_capacity_mw"),
    "installed_der": EntitySpec("installed_der", "der_bk", INSTALLED_COLUMNS, INSTALLED_TRACKED,
                                "nameplate_rating_mw"),
    "planned_der": EntitySpec("planned_der", "der_bk", PLANNED_COLUMNS, PLANNED_TRACKED,
                              "nameplate_rating_mw"),
}

FEEDER_COLUMNS = (
    "circuit_id", "source_utility", "voltage_kv", "max_hosting_capacity_mw",
    "min_hosting_capacity_mw", "has_capacity", "hca_refresh_date", "map_color", "shape_length",
    "segment_count", "installed_der_count", "installed_capacity_mw", "planned_der_count",
    "planned_capacity_mw", "total_der_count", "data_loaded_at", "pipeline_version")
DER_BY_FEEDER_COLUMNS = (
    "circuit_id", "source_utility", "der_id", "der_status", "der_type", "nameplate_rating_mw",
    "has_valid_circuit_link", "service_address", "planned_in_service_date", "project_status")
