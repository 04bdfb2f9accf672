"""The survey and dataset jobs, run from a folder of tables, against values written out by hand."""

import json

import pytest
from pyspark.sql import Row

from narrata.plans import chat_lines as CL
from narrata.plans import households as HH
from narrata.presets import household as H

ASSETS = [name for name, _ in H.MOVABLE_ASSETS + H.FIXED_ASSETS]

# Made-up households. The first is known word for word below; the others vary size, subsidies and assets.
HOUSEHOLDS = [
    dict(kode_provinsi="35", alamat="Jl. Mawar 1", nomor_kartu_keluarga="3573010101010001", id_pelanggan_pln="512345678901",
         nama_anggota_keluarga="Budi", kelurahan_desa="TANJUNG-REJO", kecamatan=" sukun ", kabupaten_kota="KOTA MALANG", provinsi=None,
         jumlah_anggota_keluarga=4, pbi_nas="YA", status_kepemilikan_rumah=1, luas_lantai=36.9, jenis_lantai_terluas=2,
         jenis_dinding_terluas=1, jenis_atap_terluas=2, sumber_air_minum_utama=3, sumber_penerangan_utama=1, daya_terpasang=3,
         bahan_bakar_utama_memasak=4, fasilitas_bab=1, jenis_kloset=1, pembuangan_akhir_tinja=1, aset_bergerak_mobil=1,
         aset_tidak_bergerak_lahan_lainnya=1, jumlah_ternak_sapi=2, skor=45.125, desil_nasional=3),
    dict(jumlah_anggota_keluarga=2, luas_lantai=float("nan"), aset_bergerak_tabung_gas=1, aset_bergerak_ac=1, aset_bergerak_sepeda=1,
         aset_tidak_bergerak_rumah_lainnya=1),
    dict(jumlah_anggota_keluarga=7, pbi_pemda=" ya", aset_bergerak_ac=2, skor=float("nan")),
]
DEMOGRAPHICS = ("Keluarga ini berlokasi di Kelurahan Tanjung-Rejo, Kecamatan Sukun, Kota Malang, Provinsi Tidak Diketahui. Keluarga terdiri dari "
                "4 orang anggota. Keluarga ini tercatat sebagai penerima Bantuan Iuran Jaminan Kesehatan Nasional (PBI-JKN).")
HOUSING = ("Mereka menempati rumah berstatus milik sendiri dengan luas lantai 36 meter persegi. Jenis lantai: keramik; dinding: tembok; "
           "atap: genteng. Sumber air minum utama dari leding/PDAM. Penerangan utama menggunakan listrik PLN dengan meteran dengan daya "
           "terpasang 1.300 watt. Bahan bakar utama untuk memasak adalah gas elpiji 3 kg. Fasilitas BAB: ada, digunakan sendiri oleh "
           "anggota keluarga, dengan jenis kloset leher angsa dan pembuangan akhir tinja ke tangki septik.")
OWNED = ("Aset bergerak yang dimiliki: mobil. Memiliki aset tidak bergerak berupa: lahan lain selain yang dihuni. "
         "Hewan ternak yang dimiliki: 2 ekor sapi.")
REASONS = [
    "Komposisi keluarga (4 orang) tergolong sedang dengan beban ketergantungan yang moderat. Tercatatnya keluarga sebagai PBI-JKN nasional "
    "menunjukkan pengakuan formal sebagai kelompok rentan/miskin. Kepemilikan aset terbatas (1 aset bergerak, 1 aset tidak bergerak) "
    "menunjukkan akumulasi kekayaan yang masih rendah.",
    "Keluarga kecil (2 orang) memiliki beban ketergantungan rendah yang mendukung efisiensi pengeluaran. Status non-PBI menunjukkan keluarga "
    "belum atau tidak teridentifikasi dalam program bantuan iuran kesehatan resmi. Kepemilikan aset yang relatif beragam (3 aset bergerak, "
    "1 aset tidak bergerak) berkontribusi positif terhadap skor kesejahteraan.",
    "Jumlah anggota keluarga yang besar (7 orang) mengindikasikan beban ketergantungan tinggi yang menekan kapasitas ekonomi rumah tangga. "
    "Tercatatnya keluarga sebagai PBI Pemda menunjukkan pengakuan formal sebagai kelompok rentan/miskin. Minimnya kepemilikan aset bergerak "
    "maupun tidak bergerak mencerminkan keterbatasan akumulasi kekayaan dan ketahanan ekonomi yang rendah.",
]
BULLETS = f"- Demografi & Lokasi: {DEMOGRAPHICS}\n- Kondisi Perumahan: {HOUSING}\n- Kepemilikan Aset & Ternak: {OWNED}"
USER = f"Profil Keluarga:\n\n[Demografi & Lokasi]\n{DEMOGRAPHICS}\n\n[Kondisi Perumahan]\n{HOUSING}\n\n[Kepemilikan Aset & Ternak]\n{OWNED}"
ASSISTANT = f"Analisis Kondisi:\n{BULLETS}\n\nReasoning: {REASONS[0]}\n\nSkor Evaluasi: 45.12\nDesil Nasional: 3"

LABELS = """status_kepemilikan_rumah: 1 milik sendiri, 2 kontrak/sewa, 3 bebas sewa, 4 dinas, 5 lainnya
jenis_lantai_terluas: 1 marmer/granit, 2 keramik, 3 parket/vinil/karpet, 4 ubin/tegel/teraso, 5 kayu/papan, 6 semen/bata merah, 7 bambu, 8 tanah, 9 lainnya
jenis_dinding_terluas: 1 tembok, 2 plesteran anyaman bambu/kawat, 3 kayu/papan/gypsum/GRC/calciboard, 4 anyaman bambu, 5 batang kayu, 6 bambu, 7 lainnya
jenis_atap_terluas: 1 beton, 2 genteng, 3 seng, 4 asbes, 5 bambu, 6 kayu/sirap, 7 jerami/ijuk/daun-daunan/rumbia, 8 lainnya
daya_terpasang: 1 450 watt, 2 900 watt, 3 1.300 watt, 4 2.200 watt, 5 lebih dari 2.200 watt
jenis_kloset: 1 leher angsa, 2 plengsengan dengan tutup, 3 plengsengan tanpa tutup, 4 cemplung/cubluk"""


def table(spark, rows):
    schema = "row_id BIGINT, " + ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in H.SURVEY_SCHEMA)
    return spark.createDataFrame([Row(row_id=i, **{name: row.get(name) for name in H.SURVEY_COLUMNS}) for i, row in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("survey")
    table(spark, HOUSEHOLDS).write.parquet(str(folder / "households.parquet"))
    return str(folder)


def column(found, name):
    return [row[name] for row in found.orderBy("row_id").collect()]


def test_cleaning(spark, survey):
    missing = {row.column_name: (row.position, row.n_missing) for row in HH.missing_profile(spark, survey).collect()}
    assert "row_id" not in missing and H.SIZE_COLUMN not in missing and missing["provinsi"][1] == 3
    assert missing["kode_provinsi"] == (2, 2) and missing["luas_lantai"][1] == 2 and missing["skor"][1] == 2 and missing["pbi_nas"][1] == 2
    gone = {"kode_provinsi", "kode_kabupaten_kota", "kode_kecamatan", "kode_kelurahan_desa", "alamat"}
    assert HH.drop_columns(spark, survey).columns == ["row_id", *[name for name in H.SURVEY_COLUMNS if name not in gone]]
    assert column(HH.pii_redact(spark, survey), "name_redacted") == ["[NAMA DISEMBUNYIKAN]"] * 3
    filled = HH.fill_missing(spark, survey).orderBy("row_id").collect()
    assert [(r.alamat, r.luas_lantai, r.skor, r.desil_nasional) for r in filled] == [
        ("Jl. Mawar 1", 36.9, 45.125, 3), ("Tidak Diketahui", -1.0, -1.0, -1), ("Tidak Diketahui", -1.0, -1.0, -1)]
    clean = HH.clean_table(spark, survey).orderBy("row_id").collect()
    assert set(clean[0].asDict()) == {"row_id", *H.SURVEY_COLUMNS} - gone
    assert [(r.nomor_kartu_keluarga, r.id_pelanggan_pln, r.nama_anggota_keluarga, r.provinsi, r.jumlah_anggota_keluarga) for r in clean] == [
        ("NKK-C6A97563", "PLN-XXXXXXXX8901", "[NAMA DISEMBUNYIKAN]", "Tidak Diketahui", 4),
        ("NKK-UNKNOWN", "PLN-UNKNOWN", "[NAMA DISEMBUNYIKAN]", "Tidak Diketahui", 2),
        ("NKK-UNKNOWN", "PLN-UNKNOWN", "[NAMA DISEMBUNYIKAN]", "Tidak Diketahui", 7)]


def test_texts(spark, survey):
    counts = HH.flag_count(spark, survey).orderBy("row_id").collect()
    assert [(r.movable_count, r.fixed_count) for r in counts] == [(1, 1), (3, 1), (0, 0)]
    rules = HH.threshold_rules(spark, survey).orderBy("row_id").collect()
    assert [(r.size_band, r.asset_tier) for r in rules] == [("medium", "limited"), ("small", "diverse"), ("large", "none")]
    assert column(HH.reasoning_text(spark, survey), "text") == REASONS
    assert column(HH.analysis_bullets(spark, survey), "text")[0] == BULLETS
    assert column(HH.user_prompt(spark, survey), "text")[0] == USER
    assert column(HH.assistant_response(spark, survey), "text")[0] == ASSISTANT
    told = HH.narrate_table(spark, survey).orderBy("row_id").first()
    assert (told.user_content, told.assistant_content) == (USER, ASSISTANT)


def test_records(spark, survey):
    messages = column(HH.chat_pack(spark, survey), "messages")[0]
    assert [tuple(m) for m in messages] == [("system", H.SYSTEM_PROMPT), ("user", USER), ("assistant", ASSISTANT)]
    assert H.SYSTEM_PROMPT.startswith("Anda adalah sistem ahli") and H.SYSTEM_PROMPT.endswith("[Angka 1-10]")
    first = HH.table_to_chat(spark, survey).orderBy("row_id").first()
    record = {"messages": [{"role": m.role, "content": m.content} for m in messages]}
    assert json.loads(first.record) == record and (first.system_content, first.user_content) == (H.SYSTEM_PROMPT, USER)
    assert json.loads(column(HH.write_chat_jsonl(spark, survey), "line")[0]) == record


def test_labels(spark, tmp_path):
    books = {line.split(": ")[0]: dict(part.split(" ", 1) for part in line.split(": ")[1].split(", ")) for line in LABELS.split("\n")}
    table(spark, [{name: code for name in books} for code in range(11)]).write.parquet(str(tmp_path / "households.parquet"))
    found = HH.decode_codes(spark, str(tmp_path)).collect()
    assert all(row[f"{name}_label"] == book.get(str(row.row_id), "tidak diketahui") for row in found for name, book in books.items())


def test_dataset_checks(spark, tmp_path):
    def record(*messages):
        return json.dumps({"messages": [{"role": role, "content": text} if role else text for role, text in messages]})

    # Made-up chat lines.
    good = [record(("system", "s"), ("user", "u" * 20), ("assistant", f"text {n}\nDesil Nasional: {n}")) for n in (1, 1, 2)]
    texts = [*good, "", "{", "[]", record(("user", " "), (None, 5)), record(("system", None), ("user", 3), ("assistant", "x"), ("x", ""))]
    spark.createDataFrame([("f", i, text) for i, text in enumerate(texts, 1)], "file_name string, line_no long, line string") \
        .write.parquet(str(tmp_path / "chat_lines.parquet"))

    def rows(query, *names):
        return sorted((tuple(row[name] for name in names) for row in query(spark, str(tmp_path)).collect()), key=str)

    assert rows(CL.check_json, "line_no", "valid") == [(1, True), (2, True), (3, True), (5, False), (6, True), (7, True), (8, True)]
    assert rows(CL.check_messages, "line_no", "n_messages", "code") == [
        (1, 3, None), (2, 3, None), (3, 3, None), (6, None, "record_not_object"), (7, 2, "message_count"), (8, 4, "message_count")]
    fine = [(line, place, None) for line in (1, 2, 3) for place in (0, 1, 2)]
    assert rows(CL.check_roles, "line_no", "message_index", "code") == fine + [
        (7, 0, "role"), (7, 1, "message_not_object"), (8, 0, None), (8, 1, None), (8, 2, None)]
    assert rows(CL.check_content, "line_no", "message_index", "code") == fine + [
        (7, 0, "empty_content"), (8, 0, "content_not_string"), (8, 1, "content_not_string"), (8, 2, None)]
    assert rows(CL.label_histogram, "label", "records") == [(1, 2), (2, 1)]
    assert rows(CL.filter_labelled, "lines", "blank", "skipped", "kept") == [(8, 1, 4, 3)]
    assert rows(CL.token_stats, "estimated", "tokens_mean", "tokens_min", "tokens_max", "over_limit", "over_limit_pct") == [(3, 11.0, 11, 11, 0, 0.0)]
    firsts = CL.first_per_label(spark, str(tmp_path)).collect()
    assert sorted((row.label, row.assistant_text) for row in firsts) == [(1, "text 1\nDesil Nasional: 1"), (2, "text 2\nDesil Nasional: 2")]
    check = CL.balance_check(spark, str(tmp_path)).first()
    assert tuple(check) == (3, 2, 1, 2, False, False)
