"""Source table schemas and the corresponding headers in supplier files."""

SCHEMAS = {
    "geo_areas": (
        "geoitem string, area_name string, area_level string, parent_geoitem string, "
        "sort_no int, area_km2 double, housing_stock bigint"
    ),
    "neighbourhood_scores": (
        "bu_code string, jaar int, "
        "lbm double, fys double, onv double, soc double, vrz double, won double"
    ),
    "code_corrections": "row_id bigint, buurt_code string, buurt_code_correctie string",
    "neighbourhood_crosswalk": (
        "row_id bigint, bu_code string, bu_naam string, wk_code string, gm_code string, "
        "corop_naam string"
    ),
    "population_stats": (
        "record_id bigint, regios string, perioden string, bevolking_begin bigint, "
        "geboorten bigint, sterfte bigint, vestiging bigint, vertrek bigint, "
        "bevolking_eind bigint, fetched_at timestamp_ntz"
    ),
    "building_records": (
        "plan_id bigint, batch_no int, gemeente string, corop string, soort string, "
        "aantal_toevoegingen bigint, aantal_onttrekkingen bigint, huur_koop string, "
        "prijsklasse string, woningtype string, locatie string, completed_on date, "
        "reported_at timestamp_ntz"
    ),
    "construction_history": (
        "geoitemcode string, geolevelcode string, periodcode int, variablecode string, "
        "waarde double"
    ),
    "form_entries": (
        "source_file string, row_no int, province string, indicator_nr string, "
        "invoerveld string, eenheid string, toelichting string, visualisatie string, "
        "bron string, verversingsfrequentie string, bijlagen string, datum_van_invoer string, "
        "peildatum string, check_1 string, check_2 string, cyclus string, databewaker string, "
        "exported_at timestamp_ntz"
    ),
    "survey_exports": (
        "file_path string, geolevel string, csv_text string, landed_at timestamp_ntz"
    ),
    "sheet_cells": (
        "province string, workbook string, sheet_no int, sheet_name string, row_no int, "
        "col_no int, cell string"
    ),
    "landed_files": (
        "file_path string, province string, landed_at timestamp_ntz, file_bytes binary"
    ),
    "portal_files": (
        "file_path string, province string, release_no int, indicator_code string, csv_text string"
    ),
}

# Maps our column names to supplier headers, where the two differ.
SOURCE_HEADERS = {
    "code_corrections": {
        "buurt_code": "BUURT_CODE",
        "buurt_code_correctie": "BUURT_CODE_CORRECTIE",
    },
    "neighbourhood_crosswalk": {
        "bu_code": "BU_CODE",
        "bu_naam": "BU_NAAM",
        "wk_code": "WK_CODE",
        "gm_code": "GM_CODE",
        "corop_naam": "COROP_NAAM",
    },
    "building_records": {
        "gemeente": "Gemeente",
        "corop": "COROP",
        "soort": "Soort",
        "aantal_toevoegingen": "Aantal toevoegingen",
        "aantal_onttrekkingen": "Aantal onttrekkingen",
        "huur_koop": "Huur/Koop",
        "prijsklasse": "Prijsklasse",
        "woningtype": "Woningtype",
        "locatie": "In-/uitbreidingslocatie",
    },
    "construction_history": {"waarde": "value"},
    "form_entries": {
        "indicator_nr": "Indicator_nr",
        "invoerveld": "Invoerveld",
        "eenheid": "Eenheid",
        "toelichting": "Toelichting",
        "visualisatie": "Visualisatie",
        "bron": "Bron",
        "verversingsfrequentie": "Verversingsfrequentie",
        "bijlagen": "Bijlagen",
        "datum_van_invoer": "Datum van invoer",
        "peildatum": "Peildatum (indien afwijkend van datum van invoer)",
        "check_1": "Check 1",
        "check_2": "Check 2",
        "cyclus": "Cyclus",
        "databewaker": "Operationeel databewaker",
    },
}
