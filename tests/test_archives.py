"""Raw downloads: ZIP archives of station files and the delimited municipality list."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from gridlens import config
from gridlens.plans import outage_model as om
from gridlens.sources import archives
from gridlens.sources import weather as wx

# Made-up station files for the test.
HEADER = ["REGIAO:;NE", "UF:;PE", "ESTACAO:;SÃO TESTE", "CODIGO (WMO):;A999", "LATITUDE:;-8,05",
          "LONGITUDE:;-34,9", "ALTITUDE:;10,5", "DATA DE FUNDACAO:;2000-01-01",
          ";".join(config.HOURLY_HEADERS) + ";"]
DATA = ["2021/01/01;0100 UTC;1,5;" + ";" * 16, "2021/01/01;0200 UTC;;" + ";" * 16]


def _write_zip(folder: str, name: str, members: dict[str, list[str]]) -> None:
    with zipfile.ZipFile(os.path.join(folder, name), "w") as zf:
        for member, lines in members.items():
            zf.writestr(member, ("\r\n".join(lines) + "\r\n").encode("latin-1"))


def test_zip_members_round_trip_into_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pe = "WX_NE_PE_A999_SAO_TESTE_01-01-2021_A_31-12-2021.CSV"
    pb = "WX_NE_PB_B999_OUTRA_01-01-2021_A_31-12-2021.CSV"
    _write_zip(folder, "2021.zip", {pe: HEADER + DATA, pb: HEADER + DATA})
    lines = archives.read_weather_archives(spark, folder).orderBy("line_no").collect()
    assert {r.member for r in lines} == {pe}
    assert [r.line_no for r in lines] == list(range(1, 12))
    assert [bytes(r.line).decode("latin-1") for r in lines] == HEADER + DATA
    assert lines[0].archive == "2021.zip"
    members = wx.members(wx.decoded_lines(archives.read_weather_archives(spark, folder))).first()
    assert (members.name, members.header_ok, members.file_year) == ("SÃO TESTE", True, 2021)


def test_each_station_file_is_a_task(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    long = [f"line {i}" for i in range(25_000)]
    for year in (2021, 2022):
        _write_zip(folder, f"{year}.zip", {f"data/{i}_PE_{year}.CSV": long[:1 + i * 8000] for i in range(4)})
    lines = archives.read_weather_archives(spark, folder)
    assert lines.rdd.getNumPartitions() == 8
    per_task = lines.groupBy(F.spark_partition_id(), "archive", "member").agg(
        F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last")).collect()
    assert sorted(r.n for r in per_task) == sorted(2 * [1, 8001, 16001, 24001]) == sorted(r["last"] for r in per_task)
    one = archives.read_weather_archives(spark, os.path.join(folder, "2022.zip"), "3_PE_")
    assert bytes(one.filter("line_no = 24001").first().line) == b"line 24000" and one.count() == 24001
    assert archives.read_weather_archives(spark, folder, "_XX_").count() == 0


def test_coordinates_list_is_read_typed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "coords.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("codigo_ibge,nome,latitude,longitude\n2611606 ,Recife,-8.05,-34.9\n0012345,\"A, B\",,1\n")
    assert [tuple(r) for r in archives.read_coordinates_csv(spark, path).collect()] == [
        ("2611606", "Recife", -8.05, -34.9), ("0012345", "A, B", None, 1.0)]


def test_municipality_csv_sniffs_the_delimiter_and_keeps_the_first_line(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "municipios.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" Municipio ;Codigo_IBGE\nRecife;2611606 \nOlinda;2609600\nRECIFE;2611606\n")
    dim = om.build_municipality(archives.read_municipality_csv(spark, path))
    got = {r.municipality_id: r.name for r in dim.collect()}
    assert got == {"2611606": "Recife", "2609600": "Olinda", "0000000": "Não identificado"}


def test_municipality_csv_without_a_code_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "municipios.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Municipio,Populacao\nRecife,1\n")
    try:
        archives.read_municipality_csv(spark, path)
    except ValueError as exc:
        assert "code column" in str(exc)
    else:
        raise AssertionError("a lookup without a code column must fail")


def test_delimiter_sniffing():
    assert archives.sniff_delimiter("a;b;c") == ";"
    assert archives.sniff_delimiter("a\tb") == "\t"
    assert archives.sniff_delimiter("codigo_ibge,nome,latitude,longitude") == ","
