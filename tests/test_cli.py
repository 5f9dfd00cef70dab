"""End-to-end CLI tests, from supplier input files to published portal files."""

import json
import os
import shutil
from datetime import date

import pytest

from regiometer.catalogue import JOBS
from regiometer.cli import main
from regiometer.operators.quality import DataQualityWarning
from regiometer.sources.deliveries import read_batches
from regiometer.storage.publication import Publication
from regiometer.storage.stored_table import StoredTable
from tests.support import rows, workbook, write_file

BATCH_HEADER = (
    "Gemeente;COROP;Soort;Aantal toevoegingen;Aantal onttrekkingen;Huur/Koop;Prijsklasse;"
    "Woningtype;In-/uitbreidingslocatie"
)
POPULATION_RECORD = {
    "RegioS": "Oost (CR)",
    "Perioden": "2002",
    "BevolkingAanHetEindeVanDePeriode_15": 277748,
}

DELIVERIES = {
    "geo_areas/areas.csv": "geoitem;area_name;area_level;parent_geoitem;sort_no;area_km2;"
    "housing_stock\npv1;Heuvelland;pv\ncr1;Oost;cr;pv1;1;854,14;296021\n",
    "neighbourhood_scores/scores.csv": "jaar,bu_code,vrz,fys,lbm\n2024,bu0,0.5,0.0001,4\n"
    "2024,BU1,0.25,NaN,4.5\n",
    "code_corrections/codes.xlsx": workbook(
        S=[["BUURT_CODE", "BUURT_CODE_CORRECTIE"], ["BU0", "BU9"], ["BU0", "BU1"]]
    ),
    "neighbourhood_crosswalk/codes.xlsx": workbook(
        S=[["COROP_NAAM", "BU_CODE"], ["Oost", "BU1"]]
    ),
    "survey_exports/prov_code/wave 1.csv": '"Provincies";"Oordeel woning|Heel blij|2009"\n'
    '"Heuvelland";51\n',
    "sheet_cells/pv1/shortage_2023.xlsx": workbook(S=[[], [], [], [2023, -6920]]),
    "sheet_cells/pv1/shortage_2024.xlsx": workbook(
        S=[["Titel"], ["Gebied"], ["Oost", -0.044]]
    ),
    "population_stats/37230NED/page_1.json": json.dumps({"value": [POPULATION_RECORD]}),
    "construction_history/until 2023.xlsx": workbook(
        S=[
            ["periodcode", "geolevelcode", "geoitemcode", "variablecode", "value"],
            [2023, "corop_code", "cr1", "d_40a", 1025],
            [2023, "corop_code", "cr1", "d_41a", 59],
        ]
    ),
    "building_records/2024.xlsx": workbook(
        S=[
            BATCH_HEADER.split(";"),
            [None, "Oost", None, 8, 3, "Huur", "Dure sociale huur"],
        ]
    ),
    "building_records/2025.csv": f"{BATCH_HEADER}\n;Oost;;5;;Koop;Topsegment koop;;\n",
    "form_entries/pv1/spring.xlsx": workbook(
        S=[
            ["Indicator_nr", "Invoerveld", "Datum van invoer"],
            ["R_118a", 2, date(2025, 1, 9)],
        ]
    ),
    "form_entries/pv1/autumn.csv": "\ufeffDatum van invoer;Indicator_nr;Invoerveld\n"
    "2-6-2025;R_118a;28",
}


@pytest.fixture
def inputs(spark, tmp_path):
    for name, content in DELIVERIES.items():
        write_file(tmp_path / "in" / name, content)
    return tmp_path / "in"


def test_publish_converts_deliveries_to_portal_files(inputs, tmp_path, capsys):
    assert (
        main(
            ["publish", str(inputs), f"{tmp_path}/out", "--files", f"{tmp_path}/files"]
        )
        == 0
    )
    assert "geoitem;period;mo_12d;geolevel" in capsys.readouterr().out
    files = {
        path.stem: sorted(path.read_text().split()[1:])
        for path in tmp_path.glob("files/*.csv")
    }
    assert files.pop("MO_11a")[:3] == [
        "cr1;corop_id;2,3376719894872324;2023",
        "cr1;corop_id;4,3999999999999995;2024",
        "nl00;nederland;3,5;2021",
    ]
    assert files == {
        "MO_10a": ["cr1;corop_id;2024;4,25"],
        "D_39a": ["cr1;corop_id;2024;0,0001"],
        "D_39aa": ["cr1;corop_id;2024;0,375"],
        "MO_11b": ["pv1;51;heel_blij;2009;prov_code"],
        "MO_12d": ["cr1;2002;3,075233665048893;corop_id"],
        "D_40a": [
            "cr1;corop_code;2023;1025",
            "cr1;corop_code;2024;8",
            "cr1;corop_code;2025;5",
        ],
        "D_40b": ["cr1;corop_code;2024;5", "cr1;corop_code;2025;5"],
        "D_41a": [
            "cr1;corop_code;2023;59,0",
            "cr1;corop_code;2024;100,0",
            "cr1;corop_code;2025;0,0",
        ],
        "R_118a": ["pv1;prov_id;m1y2025;2", "pv1;prov_id;m6y2025;28"],
    }


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("neighbourhood_scores/scores.csv", "bu_code,jaar,lbm\n", "fys, vrz"),
        ("building_records/2025.csv", "COROP;Soort\n", "Gemeente, Aantal toevoegingen"),
        (
            "population_stats/37230NED/page_1.json",
            '{"value": [{"RegioS": "x"}]}',
            "perioden, bev",
        ),
        (
            "building_records/2025.csv",
            f"{BATCH_HEADER}\n;Oost;;5",
            "2025.csv: malformed record",
        ),
        (
            "building_records/2025.csv",
            f"{BATCH_HEADER}\n;Oost;;vijf;;;;;",
            "holds vijf",
        ),
        (
            "code_corrections/x.csv",
            'BUURT_CODE;BUURT_CODE_CORRECTIE\nA;"B\nC',
            "x.csv: malformed",
        ),
        (
            "form_entries/pv1/notes.txt",
            "geen export",
            "notes.txt: unsupported file type",
        ),
    ],
)
def test_invalid_input_reports_error_and_writes_no_output(
    inputs, tmp_path, capsys, name, content, message
):
    write_file(inputs / name, content)
    assert main(["publish", str(inputs), f"{tmp_path}/out"]) == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_republish_picks_up_changed_input_with_same_size_and_mtime(inputs, tmp_path):
    export_path = inputs / "form_entries/pv1/autumn.csv"
    command = [
        "publish",
        str(inputs),
        f"{tmp_path}/out",
        "--files",
        f"{tmp_path}/files",
    ]
    for value in ("28", "99"):
        write_file(export_path, export_path.read_text()[:-2] + value)
        os.utime(export_path, (0, 0))
        assert main([*command, "--only", "R_118a"]) == 0
        assert f"m6y2025;{value}" in (tmp_path / "files/R_118a.csv").read_text()


def test_release_from_deliveries_writes_files_only_if_all_jobs_succeed(
    spark, inputs, tmp_path
):
    folders = {
        "form_entries": "forms",
        "sheet_cells": "shortage",
        "population_stats": "statistics",
    }
    for table, folder in folders.items():
        shutil.copytree(inputs / table, inputs / "landed_files" / folder)
    write_file(inputs / "landed_files/forms/pv1/empty.csv", "")
    output_dir = write_file(tmp_path / "out/theirs.csv", "theirs").parent
    with pytest.warns(DataQualityWarning, match="match no workbook: stock_2019"):
        published_df = JOBS["release_from_deliveries"](
            spark, str(inputs), str(output_dir)
        )
    assert rows(published_df.filter("period = 'm6y2025'"), "value_text") == [("28",)]
    assert (output_dir / "MO_10a.csv").read_text().split()[1:] == [
        "cr1;corop_id;2024;4,25"
    ]
    assert (
        StoredTable(spark, output_dir / "_reports/forms/quarantine").read().count() == 1
    )

    before = {path.name: path.read_bytes() for path in output_dir.glob("*.csv")}
    write_file(
        inputs / "neighbourhood_scores/more.csv",
        "bu_code,jaar,lbm,fys,vrz\nBU1,2024,1,1,1",
    )
    write_file(
        inputs / "building_records/2026.csv", f'{BATCH_HEADER}\n;Oost;;1;;;;;"open'
    )
    assert main(["run", "release_from_deliveries", str(inputs), str(output_dir)]) == 1
    assert {path.name: path.read_bytes() for path in output_dir.glob("*.csv")} == before
    assert len(before) == 11


def test_read_batches_supports_multiline_fields(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", f'{BATCH_HEADER}\n;Oost;"a\nb";5;;;;;\n;Oost;;7;;;;;\n'
    )
    records_df = read_batches(spark, path)
    assert rows(records_df, "soort", "aantal_toevoegingen") == [(None, 7), ("a\nb", 5)]


def test_job_fails_when_statistics_field_is_missing_from_all_pages(
    inputs, tmp_path, capsys
):
    command = ["run", "population_growth_benchmark", str(inputs), f"{tmp_path}/out"]
    assert main(command) == 1
    assert "bevolking_begin" in capsys.readouterr().err
    page = json.dumps(
        {"value": [POPULATION_RECORD | {"BevolkingAanHetBeginVanDePeriode_1": 138874}]}
    )
    write_file(inputs / "population_stats/37230NED/page_1.json", page)
    assert main(command) == 0
    assert "100.0" in capsys.readouterr().out


def test_publish_overwrites_only_selected_indicators(spark, inputs, tmp_path):
    command = ["publish", str(inputs), f"{tmp_path}/out", "--only"]
    assert main([*command, "D_40a", "D_40b"]) == 0
    write_file(inputs / "building_records/2026.csv", f"{BATCH_HEADER}\n;Oost;;1;;;;;\n")
    assert main([*command, "D_40a"]) == main([*command, "R_122a"]) == 0
    assert main([*command, "D_99z"]) == 1
    publication = Publication(spark, tmp_path / "out")
    latest = {
        code: max(rows(publication.read(code), "period")) for code in publication.codes
    }
    assert latest == {"D_40a": ("2026",), "D_40b": ("2025",)}


def test_run_executes_job_by_name(spark, inputs, tmp_path):
    assert main(["run", "construction_trends", str(inputs), f"{tmp_path}/out"]) == 0
    result_df = StoredTable(spark, tmp_path / "out/result").read()
    assert rows(result_df, "year", "running_total") == [(2024, 5), (2025, 10)]
    assert (
        main(["run", "area_per_resident_indicator", str(inputs), f"{tmp_path}/out"])
        == 0
    )
    assert Publication(spark, tmp_path / "out").codes == ["MO_12d"]


def test_parameters_are_passed_to_jobs_that_accept_them(spark, inputs, tmp_path):
    folders = [str(inputs), f"{tmp_path}/out"]
    write_file(
        inputs / "survey_exports/prov_code/b.csv", "Provincies;Fijn huis|Ja|2012\nX;7"
    )
    assert (
        main(
            [
                "publish",
                *folders,
                "--set",
                "topic=Fijn huis",
                "--set",
                "first_year=2030",
            ]
        )
        == 0
    )
    publication = Publication(spark, tmp_path / "out")
    assert rows(publication.read("MO_11b"), "MO_11b") == [("7",)]
    assert rows(publication.read("D_40b"), "period") == [("2030",), ("2031",)]

    assert (
        main(
            ["run", "form_monthly_carry_forward", *folders, "--set", "last=2025-02-01"]
        )
        == 0
    )
    assert StoredTable(spark, tmp_path / "out/result").read().count() == 2


def test_table_code_selects_statistics_table(spark, inputs, tmp_path):
    page = json.dumps({"value": [POPULATION_RECORD | {"Perioden": "2030JJ00"}]})
    write_file(inputs / "population_stats/11111NED/page_1.json", page)
    command = ["publish", str(inputs), f"{tmp_path}/out", "--only", "MO_12d", "--set"]
    assert main([*command, "table_code=11111NED"]) == 0
    assert main([*command, "table_code=22222NED"]) == 1
    assert rows(Publication(spark, tmp_path / "out").read("MO_12d"), "period") == [
        ("2030JJ00",)
    ]


@pytest.mark.parametrize("command", [["publish"], ["run", "history_outliers"]])
def test_rejects_unknown_parameter(inputs, tmp_path, capsys, command):
    assert (
        main([*command, str(inputs), f"{tmp_path}/out", "--set", "yaers=[2024]"]) == 1
    )
    assert "yaers" in capsys.readouterr().err


def test_batches_are_numbered_in_input_order(spark, inputs):
    paths = [inputs / "building_records" / name for name in ("2025.csv", "2024.xlsx")]
    assert rows(read_batches(spark, paths), "batch_no", "aantal_toevoegingen") == [
        (1, 5),
        (2, 8),
    ]


def test_all_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
