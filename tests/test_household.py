"""Household cleaning and narration: DuckDB SQL, a fully known example and column-level cases."""

import math

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from narrata.functions.text import fixed2
from narrata.operators import clean as C
from narrata.operators.narrate import text_or_default, title_case
from narrata.plans import households as HH
from narrata.plans import households_sql as HS
from narrata.presets import household as H

SQL_CASES = {
    "fill_missing": (HH.fill_missing, HS.FILL_MISSING),
    "clean_table": (HH.clean_table, HS.CLEAN_TABLE),
    "drop_columns": (HH.drop_columns, HS.DROP_COLUMNS),
    "pii_hash": (HH.pii_hash, HS.PII_HASH),
    "pii_mask": (HH.pii_mask, HS.PII_MASK),
    "pii_redact": (HH.pii_redact, HS.PII_REDACT),
    "missing_profile": (HH.missing_profile, HS.MISSING_PROFILE),
    "missing_report": (HH.missing_report, HS.MISSING_REPORT),
    "pseudonym_collisions": (HH.pseudonym_collisions, HS.PSEUDONYM_COLLISIONS),
    "decode_codes": (HH.decode_codes, HS.DECODE_CODES),
    "text_or_default": (HH.text_or_default, HS.TEXT_OR_DEFAULT),
    "title_case": (HH.title_case, HS.TITLE_CASE),
    "quantity_phrase": (HH.quantity_phrase, HS.QUANTITY_PHRASE),
    "flag_list": (HH.flag_list, HS.FLAG_LIST),
    "count_list": (HH.count_list, HS.COUNT_LIST),
    "conditional_sentence": (HH.conditional_sentence, HS.CONDITIONAL_SENTENCE),
    "flag_count": (HH.flag_count, HS.FLAG_COUNT),
    "threshold_rules": (HH.threshold_rules, HS.THRESHOLD_RULES),
    "format_targets": (HH.format_targets, HS.FORMAT_TARGETS),
    "narrate_demographics": (HH.narrate_demographics, HS.NARRATE_DEMOGRAPHICS),
    "narrate_housing": (HH.narrate_housing, HS.NARRATE_HOUSING),
    "narrate_assets": (HH.narrate_assets, HS.NARRATE_ASSETS),
    "reasoning_text": (HH.reasoning_text, HS.REASONING_TEXT),
    "analysis_bullets": (HH.analysis_bullets, HS.ANALYSIS_BULLETS),
    "user_prompt": (HH.user_prompt, HS.USER_PROMPT),
    "assistant_response": (HH.assistant_response, HS.ASSISTANT_RESPONSE),
    "narrate_table": (HH.narrate_table, HS.NARRATE_TABLE),
}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "NULL"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    return str(v)


def _rows(records, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in records)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, sql = SQL_CASES[name]
    got = query(spark, base)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW households AS SELECT * FROM read_parquet('{base}/households.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert got.columns == cols
    assert _rows([r.asDict() for r in got.collect()], cols) == _rows(expected, cols)


def _one_household(spark, **values):
    row = {n: None for n in H.SURVEY_COLUMNS}
    row.update(values)
    schema = "row_id BIGINT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in H.SURVEY_SCHEMA)
    return spark.createDataFrame([Row(row_id=1, **{n: row[n] for n in H.SURVEY_COLUMNS})], schema)


def test_worked_example(spark):
    # A made-up household whose four texts are known word for word.
    flags = {n: 2 for n, _ in H.MOVABLE_ASSETS + H.FIXED_ASSETS}
    livestock = {n: 0 for n, _ in H.LIVESTOCK}
    df = _one_household(
        spark, kelurahan_desa="ARJOWINANGUN", kecamatan="KEDUNGKANDANG", kabupaten_kota="KOTA MALANG",
        provinsi="JAWA TIMUR", jumlah_anggota_keluarga=6, pbi_nas="YA", pbi_pemda="YA",
        status_kepemilikan_rumah=5, luas_lantai=20.0, jenis_lantai_terluas=6, jenis_dinding_terluas=4,
        jenis_atap_terluas=8, sumber_air_minum_utama=8, sumber_penerangan_utama=4, daya_terpasang=1,
        bahan_bakar_utama_memasak=8, fasilitas_bab=6, jenis_kloset=4, pembuangan_akhir_tinja=5,
        skor=0.0, desil_nasional=1, **flags, **livestock)
    p = H.paragraphs(H.sentence_parts(HH.cleaned(df))).first()
    assert p.demographics == (
        "Keluarga ini berlokasi di Kelurahan Arjowinangun, Kecamatan Kedungkandang, Kota Malang, "
        "Provinsi Jawa Timur. Keluarga terdiri dari 6 orang anggota. Keluarga ini tercatat sebagai "
        "penerima Bantuan Iuran Jaminan Kesehatan Nasional (PBI-JKN) dan penerima Bantuan Iuran Pemda.")
    assert p.housing == (
        "Mereka menempati rumah berstatus lainnya dengan luas lantai 20 meter persegi. Jenis lantai: "
        "semen/bata merah; dinding: anyaman bambu; atap: lainnya. Sumber air minum utama dari mata air "
        "tak terlindung. Penerangan utama bukan listrik (bukan listrik (lampu minyak/lilin/obor)). "
        "Bahan bakar utama untuk memasak adalah briket. Fasilitas BAB: tidak ada fasilitas BAB, dengan "
        "jenis kloset cemplung/cubluk dan pembuangan akhir tinja ke pantai/tanah lapang/kebun.")
    assert p.assets == ("Tidak memiliki aset bergerak yang tercatat. Tidak memiliki lahan atau rumah "
                        "lain selain yang dihuni. Tidak memiliki hewan ternak.")
    assert p.reasoning == (
        "Jumlah anggota keluarga yang besar (6 orang) mengindikasikan beban ketergantungan tinggi yang "
        "menekan kapasitas ekonomi rumah tangga. Tercatatnya keluarga sebagai PBI-JKN nasional dan PBI "
        "Pemda menunjukkan pengakuan formal sebagai kelompok rentan/miskin. Minimnya kepemilikan aset "
        "bergerak maupun tidak bergerak mencerminkan keterbatasan akumulasi kekayaan dan ketahanan "
        "ekonomi yang rendah.")
    msg = H.narrate(HH.cleaned(df)).first()
    assert msg.assistant_content.endswith("\n\nSkor Evaluasi: 0.00\nDesil Nasional: 1")
    assert msg.user_content.startswith("Profil Keluarga:\n\n[Demografi & Lokasi]\nKeluarga ini")


def test_column_cases(spark):
    df = spark.createDataFrame(
        [("3573010101010001", "512345678901", " TANJUNG-REJO ", 0.125),
         (None, "123456", "sukun 2a", 2.675),
         ("x", "12", "KAB.MALANG", 100.5),
         ("y", None, "  ", -1.0)],
        "card string, acct string, village string, score double")
    out = df.select(C.hash_pseudonym(F.col("card"), "NKK-").alias("h"),
                    C.mask_keep_last(F.col("acct"), "PLN-").alias("m"),
                    title_case(text_or_default(F.col("village"), "suatu kelurahan"), keep=H.TEXT_FILL).alias("t"),
                    fixed2(F.col("score")).alias("s")).collect()
    assert [r.h for r in out][:2] == ["NKK-C6A97563", "NKK-UNKNOWN"]
    assert [r.m for r in out] == ["PLN-XXXXXXXX8901", "PLN-XXXX3456", "PLN-XXXX12", "PLN-UNKNOWN"]
    assert [r.t for r in out] == ["Tanjung-Rejo", "Sukun 2A", "Kab.Malang", "Suatu Kelurahan"]
    assert [r.s for r in out][:3] == ["0.12", "2.67", "100.50"]


def test_phrases_and_bands(spark):
    rows = [dict(jumlah_anggota_keluarga=s, luas_lantai=a) for s, a in
            [(2, 20.9), (3, 0.5), (5, 0.0), (6, -1.0), (None, None), (0, 1500.7)]]
    df = spark.createDataFrame(
        [Row(row_id=i, **{n: r.get(n) for n in H.SURVEY_COLUMNS}) for i, r in enumerate(rows)],
        "row_id BIGINT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in H.SURVEY_SCHEMA))
    got = {r.row_id: r for r in H.sentence_parts(HH.cleaned(df)).collect()}
    assert [got[i].size_phrase for i in range(6)] == [
        "2 orang", "3 orang", "5 orang", "6 orang", "sejumlah yang tidak diketahui", "0 orang"]
    assert [got[i].area_phrase for i in range(6)] == [
        "20 meter persegi", "luas tidak tercatat", "luas tidak tercatat", "luas tidak tercatat",
        "luas tidak tercatat", "1500 meter persegi"]
    assert [got[i].size_band for i in range(6)] == ["small", "medium", "medium", "large", None, "small"]


def test_conversion_properties(spark, odd):
    """Every row becomes one record; no raw identifier reaches the text; labels round-trip."""
    raw = HH.households(spark, odd)
    recs = HH.chat_records(raw)
    assert recs.count() == raw.count()
    joined = recs.join(raw.select("row_id", "nomor_kartu_keluarga", "nama_anggota_keluarga", "alamat"), "row_id")
    leaked = joined.where(
        (F.col("nomor_kartu_keluarga").isNotNull() & F.col("record").contains(F.col("nomor_kartu_keluarga")))
        | (F.col("nama_anggota_keluarga").isNotNull() & (F.length("nama_anggota_keluarga") > 3)
           & F.col("user_content").contains(F.col("nama_anggota_keluarga"))))
    assert leaked.count() == 0
    check = HH.label_roundtrip_check(spark, odd).first()
    assert check.mismatched == 0
    assert check.records == raw.count()


# Made-up households: the columns that are set, then the sentences expected from them.
NO_SUBSIDY = "Keluarga ini tidak tercatat sebagai penerima bantuan iuran (non-PBI)."
NO_MOVABLE = "Tidak memiliki aset bergerak yang tercatat."
NO_FIXED = "Tidak memiliki lahan atau rumah lain selain yang dihuni."
HOUSEHOLDS = [
    (dict(pbi_nas=" ya ", pbi_pemda="YA", aset_bergerak_tabung_gas=1, aset_tidak_bergerak_lahan_lainnya=1),
     dict(subsidy_sentence="Keluarga ini tercatat sebagai penerima Bantuan Iuran Jaminan Kesehatan Nasional (PBI-JKN) "
                           "dan penerima Bantuan Iuran Pemda.",
          movable_sentence="Aset bergerak yang dimiliki: tabung gas (≥5,5 kg).",
          fixed_sentence="Memiliki aset tidak bergerak berupa: lahan lain selain yang dihuni.",
          livestock_sentence="Tidak memiliki hewan ternak.",
          lighting_sentence="Penerangan utama bukan listrik (tidak diketahui).",
          fuel_sentence="Bahan bakar utama untuk memasak adalah tidak diketahui.")),
    (dict(pbi_nas="Y", pbi_pemda="\tYa", aset_bergerak_tabung_gas=2, aset_bergerak_lemari_es=3),
     dict(subsidy_sentence="Keluarga ini tercatat sebagai penerima Bantuan Iuran Pemda.",
          movable_sentence=NO_MOVABLE, fixed_sentence=NO_FIXED)),
    (dict(aset_bergerak_tabung_gas=1, aset_bergerak_ac=1, jumlah_ternak_sapi=2, jumlah_ternak_babi=1,
          sumber_penerangan_utama=1, daya_terpasang=2, bahan_bakar_utama_memasak=0),
     dict(subsidy_sentence=NO_SUBSIDY,
          movable_sentence="Aset bergerak yang dimiliki: tabung gas (≥5,5 kg), AC (air conditioner).",
          livestock_sentence="Hewan ternak yang dimiliki: 2 ekor sapi, 1 ekor babi.",
          lighting_sentence="Penerangan utama menggunakan listrik PLN dengan meteran dengan daya terpasang 900 watt.",
          fuel_sentence="Keluarga ini tidak memasak di rumah.")),
    (dict(jumlah_ternak_kuda=0, jumlah_ternak_kambing_domba=3, sumber_penerangan_utama=3, bahan_bakar_utama_memasak=4),
     dict(livestock_sentence="Hewan ternak yang dimiliki: 3 ekor kambing/domba.",
          lighting_sentence="Penerangan utama menggunakan listrik non-PLN.",
          fuel_sentence="Bahan bakar utama untuk memasak adalah gas elpiji 3 kg.")),
    (dict(sumber_penerangan_utama=4, daya_terpasang=9, bahan_bakar_utama_memasak=11),
     dict(lighting_sentence="Penerangan utama bukan listrik (bukan listrik (lampu minyak/lilin/obor)).",
          fuel_sentence="Bahan bakar utama untuk memasak adalah lainnya.")),
    (dict(sumber_penerangan_utama=2, daya_terpasang=5, bahan_bakar_utama_memasak=1),
     dict(lighting_sentence="Penerangan utama menggunakan listrik PLN tanpa meteran dengan daya terpasang lebih dari "
                            "2.200 watt.",
          fuel_sentence="Bahan bakar utama untuk memasak adalah listrik.")),
]


def test_literal_sentences(spark):
    rows = [Row(row_id=i, **{n: given.get(n) for n in H.SURVEY_COLUMNS}) for i, (given, _) in enumerate(HOUSEHOLDS)]
    df = spark.createDataFrame(rows, "row_id BIGINT, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in H.SURVEY_SCHEMA))
    got = {r.row_id: r.asDict() for r in H.sentence_parts(HH.cleaned(df)).collect()}
    for i, (_, expected) in enumerate(HOUSEHOLDS):
        assert {name: got[i][name] for name in expected} == expected


WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "\x1c\x1d\x1e\x1f"


def test_place_names_match_python_title(spark, odd):
    raw = HH.households(spark, odd)
    for col in H.PLACE_COLUMNS:
        got = HH.title_case(spark, odd).select("row_id", F.col(col).alias("t"))
        pairs = raw.select("row_id", F.col(col).alias("v")).join(got, "row_id").distinct().collect()
        for r in pairs:
            v = r.v if r.v is not None else H.TEXT_FILL
            s = v.strip(WS) or H.PLACE_DEFAULTS[col]
            assert r.t == (s if s == H.TEXT_FILL else s.title()), (col, v)


def test_missing_report_format(spark, odd):
    raw = HH.households(spark, odd)
    counts = raw.agg(*[F.count_if(C.is_missing(raw, n)).alias(n) for n in raw.columns]).first().asDict()
    order = sorted(((c, i) for i, c in enumerate(raw.columns) if counts[c]), key=lambda x: (-counts[x[0]], x[1]))
    expected = ["=== LAPORAN MISSING VALUES (PER KOLOM) ===", ""] + [
        f"  {c:<45}: {counts[c]:>8} baris" for c, _ in order]
    got = [r.text for r in HH.missing_report(spark, odd).orderBy("line_no").collect()]
    assert got == expected


def test_convert_then_sample_sizes(spark, odd):
    raw = HH.households(spark, odd)
    avail = {r.desil_nasional: r["count"] for r in
             raw.where(F.col("desil_nasional").between(1, 10)).groupBy("desil_nasional").count().collect()}
    got = HH.convert_then_sample(spark, odd)
    sizes = {r.label: r["count"] for r in got.groupBy("label").count().collect()}
    assert sizes == {k: min(100, n) for k, n in avail.items()}
    assert sorted(r.position for r in got.collect()) == list(range(1, sum(sizes.values()) + 1))


def test_absent_columns_read_as_missing(spark, odd):
    whole = HH.households(spark, odd)
    absent = [name for name, _ in H.LIVESTOCK] + ["provinsi", "pbi_nas", H.AREA_COLUMN, H.SCORE_COLUMN]
    nulls = whole.select(*[F.lit(None).cast(t).alias(n) if n in absent else n for n, t in whole.dtypes])
    assert sorted(HH.narrated(whole.drop(*absent)).collect()) == sorted(HH.narrated(nulls).collect())
