"""Household welfare survey preset: schema, column policy, codebooks, wording and paragraphs.

The survey rows are turned into three Indonesian paragraphs (demographics and location,
housing, assets and livestock), a rule-based reasoning text and the copied score and decile.
All of it is expressed as Column expressions over the cleaned table, so the whole narration
is one projection inside a single stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from narrata.functions.text import fixed2, strip_ws
from narrata.operators.clean import ColumnPolicy
from narrata.operators.narrate import (count_true, decode, first_match, integer_phrase,
                                       join_nonnull, joined_list, text_or_default, title_case)
from narrata.session import compile_wide_rows

# ---------------------------------------------------------------------------------------------
# Schema and column policy
# ---------------------------------------------------------------------------------------------

REGION_CODE_COLUMNS = ("kode_provinsi", "kode_kabupaten_kota", "kode_kecamatan", "kode_kelurahan_desa")
ADDRESS_COLUMN = "alamat"
CARD_COLUMN = "nomor_kartu_keluarga"
ACCOUNT_COLUMN = "id_pelanggan_pln"
NAME_COLUMN = "nama_anggota_keluarga"
PLACE_COLUMNS = ("kelurahan_desa", "kecamatan", "kabupaten_kota", "provinsi")
SIZE_COLUMN = "jumlah_anggota_keluarga"
AREA_COLUMN = "luas_lantai"
SUBSIDY_COLUMNS = ("pbi_nas", "pbi_pemda")
SCORE_COLUMN = "skor"
DECILE_COLUMN = "desil_nasional"

# Movable assets in narrative order, with their labels (flag 1 = owned).
MOVABLE_ASSETS = (
    ("aset_bergerak_tabung_gas", "tabung gas (≥5,5 kg)"),
    ("aset_bergerak_lemari_es", "lemari es/kulkas"),
    ("aset_bergerak_ac", "AC (air conditioner)"),
    ("aset_bergerak_pemanas_air", "pemanas air (water heater)"),
    ("aset_bergerak_telepon_rumah", "telepon rumah/PSTN"),
    ("aset_bergerak_tv_datar", "televisi datar"),
    ("aset_bergerak_emas_perhiasan", "perhiasan emas"),
    ("aset_bergerak_komputer_laptop_tablet", "komputer/laptop/tablet"),
    ("aset_bergerak_sepeda_motor", "sepeda motor"),
    ("aset_bergerak_sepeda", "sepeda"),
    ("aset_bergerak_mobil", "mobil"),
    ("aset_bergerak_perahu", "perahu"),
    ("aset_bergerak_kapal_perahu_motor", "kapal/perahu motor"),
    ("aset_bergerak_smartphone", "smartphone"),
)

# Fixed assets in narrative order, with their labels (flag 1 = owned).
FIXED_ASSETS = (
    ("aset_tidak_bergerak_lahan_lainnya", "lahan lain selain yang dihuni"),
    ("aset_tidak_bergerak_rumah_lainnya", "rumah lain selain yang dihuni"),
)

# Livestock count columns in narrative order, with the animal names.
LIVESTOCK = (
    ("jumlah_ternak_sapi", "sapi"),
    ("jumlah_ternak_kerbau", "kerbau"),
    ("jumlah_ternak_kuda", "kuda"),
    ("jumlah_ternak_babi", "babi"),
    ("jumlah_ternak_kambing_domba", "kambing/domba"),
)

# Survey codebooks: integer code -> Indonesian label, one per coded housing column.
TENURE = {1: "milik sendiri", 2: "kontrak/sewa", 3: "bebas sewa", 4: "dinas", 5: "lainnya"}
FLOOR = {1: "marmer/granit", 2: "keramik", 3: "parket/vinil/karpet", 4: "ubin/tegel/teraso",
         5: "kayu/papan", 6: "semen/bata merah", 7: "bambu", 8: "tanah", 9: "lainnya"}
WALL = {1: "tembok", 2: "plesteran anyaman bambu/kawat", 3: "kayu/papan/gypsum/GRC/calciboard",
        4: "anyaman bambu", 5: "batang kayu", 6: "bambu", 7: "lainnya"}
ROOF = {1: "beton", 2: "genteng", 3: "seng", 4: "asbes", 5: "bambu", 6: "kayu/sirap",
        7: "jerami/ijuk/daun-daunan/rumbia", 8: "lainnya"}
WATER = {1: "air kemasan bermerk", 2: "air isi ulang", 3: "leding/PDAM", 4: "sumur bor/pompa",
         5: "sumur terlindung", 6: "sumur tak terlindung", 7: "mata air terlindung",
         8: "mata air tak terlindung", 9: "air permukaan (sungai/danau/waduk/kolam/irigasi)",
         10: "air hujan", 11: "lainnya"}
LIGHTING = {1: "listrik PLN dengan meteran", 2: "listrik PLN tanpa meteran", 3: "listrik non-PLN",
            4: "bukan listrik (lampu minyak/lilin/obor)"}
POWER = {1: "450 watt", 2: "900 watt", 3: "1.300 watt", 4: "2.200 watt", 5: "lebih dari 2.200 watt"}
COOKING_FUEL = {0: "tidak memasak di rumah", 1: "listrik", 2: "gas elpiji 5,5 kg/blue gaz",
                3: "gas elpiji 12 kg", 4: "gas elpiji 3 kg", 5: "gas kota/meteran PGN", 6: "biogas",
                7: "minyak tanah", 8: "briket", 9: "arang", 10: "kayu bakar", 11: "lainnya"}
TOILET_ACCESS = {1: "ada, digunakan sendiri oleh anggota keluarga",
                 2: "ada, digunakan bersama keluarga tertentu", 3: "ada, di MCK komunal",
                 4: "ada, di MCK umum/siapa pun dapat menggunakan",
                 5: "ada, namun anggota keluarga tidak menggunakan", 6: "tidak ada fasilitas BAB"}
TOILET_TYPE = {1: "leher angsa", 2: "plengsengan dengan tutup", 3: "plengsengan tanpa tutup",
               4: "cemplung/cubluk"}
SEWAGE = {1: "tangki septik", 2: "IPAL (Instalasi Pengolahan Air Limbah)",
          3: "kolam/sawah/sungai/danau/laut", 4: "lubang tanah", 5: "pantai/tanah lapang/kebun",
          6: "lainnya"}

# Coded column -> its codebook, in the order of the decoded-label output.
CODEBOOKS = {
    "status_kepemilikan_rumah": TENURE,
    "jenis_lantai_terluas": FLOOR,
    "jenis_dinding_terluas": WALL,
    "jenis_atap_terluas": ROOF,
    "sumber_air_minum_utama": WATER,
    "sumber_penerangan_utama": LIGHTING,
    "daya_terpasang": POWER,
    "bahan_bakar_utama_memasak": COOKING_FUEL,
    "fasilitas_bab": TOILET_ACCESS,
    "jenis_kloset": TOILET_TYPE,
    "pembuangan_akhir_tinja": SEWAGE,
}

_STRING_COLUMNS = (REGION_CODE_COLUMNS + (ADDRESS_COLUMN, CARD_COLUMN, ACCOUNT_COLUMN, NAME_COLUMN)
                   + PLACE_COLUMNS)
# Column order of the survey extract (without the row key).
SURVEY_COLUMNS = (
    _STRING_COLUMNS + (SIZE_COLUMN,) + SUBSIDY_COLUMNS + tuple(CODEBOOKS) + (AREA_COLUMN,)
    + tuple(c for c, _ in MOVABLE_ASSETS) + tuple(c for c, _ in FIXED_ASSETS)
    + tuple(c for c, _ in LIVESTOCK) + (SCORE_COLUMN, DECILE_COLUMN)
)
_DOUBLE_COLUMNS = (AREA_COLUMN, SCORE_COLUMN)


def survey_type(name: str) -> T.DataType:
    """The declared type of a survey column: identifiers and names as text, codes as INT."""
    if name in _STRING_COLUMNS or name in SUBSIDY_COLUMNS:
        return T.StringType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.IntegerType()


SURVEY_SCHEMA = T.StructType([T.StructField(n, survey_type(n), True) for n in SURVEY_COLUMNS])

TEXT_FILL = "Tidak Diketahui"
NUMERIC_FILL = -1

POLICY = ColumnPolicy(
    drop=REGION_CODE_COLUMNS + (ADDRESS_COLUMN,),
    hash={CARD_COLUMN: "NKK-"},
    mask={ACCOUNT_COLUMN: "PLN-"},
    redact={NAME_COLUMN: "[NAMA DISEMBUNYIKAN]"},
    text_fill=TEXT_FILL,
    numeric_fill=NUMERIC_FILL,
)

# The system prompt as the job configuration defines it (a folded block: single line breaks
# became spaces), already stripped.
SYSTEM_PROMPT = (
    "Anda adalah sistem ahli analisis profil kesejahteraan sosial yang objektif dan presisi. \n"
    "Tugas Anda: 1. Menganalisis kondisi sosial-ekonomi keluarga berdasarkan deskripsi yang "
    "diberikan. 2. Memberikan penalaran (reasoning) komprehensif yang mencakup aspek: - Kepemilikan "
    "aset dan kualitas hunian. - Komposisi anggota keluarga dan beban ketergantungan. - Stabilitas "
    "pendapatan dan akses kebutuhan dasar.\n"
    "3. Menentukan skor evaluasi internal (0-100) dan estimasi desil nasional (1-10) berdasarkan "
    "kriteria kemiskinan makro yang berlaku.\n"
    "Gunakan format output berikut: - Analisis Kondisi: (Bedah poin-poin krusial dari deskripsi) "
    "- Reasoning: (Penjelasan mengapa keluarga tersebut masuk ke kategori skor/desil tertentu, "
    "hubungkan antar variabel) - Skor Evaluasi: [Angka] - Desil Nasional: [Angka 1-10]"
)

# ---------------------------------------------------------------------------------------------
# Wording of the narrative (fixed phrases of the preset)
# ---------------------------------------------------------------------------------------------

UNKNOWN_LABEL = "tidak diketahui"
NOT_AVAILABLE = "tidak tersedia"
PLACE_DEFAULTS = {"kelurahan_desa": "suatu kelurahan", "kecamatan": "suatu kecamatan",
                  "kabupaten_kota": "suatu kabupaten/kota", "provinsi": "suatu provinsi"}
SIZE_UNKNOWN = "sejumlah yang tidak diketahui"
AREA_UNKNOWN = "luas tidak tercatat"
SUBSIDY_LABELS = ("penerima Bantuan Iuran Jaminan Kesehatan Nasional (PBI-JKN)",
                  "penerima Bantuan Iuran Pemda")
SUBSIDY_SHORT_LABELS = ("PBI-JKN nasional", "PBI Pemda")
SUBSIDY_YES = "YA"
NO_SUBSIDY = "Keluarga ini tidak tercatat sebagai penerima bantuan iuran (non-PBI)."
NO_MOVABLE = "Tidak memiliki aset bergerak yang tercatat."
NO_FIXED = "Tidak memiliki lahan atau rumah lain selain yang dihuni."
NO_LIVESTOCK = "Tidak memiliki hewan ternak."
NO_COOKING = "Keluarga ini tidak memasak di rumah."

REASON_NO_SUBSIDY = ("Status non-PBI menunjukkan keluarga belum atau tidak teridentifikasi "
                     "dalam program bantuan iuran kesehatan resmi.")
REASON_NO_ASSETS = ("Minimnya kepemilikan aset bergerak maupun tidak bergerak mencerminkan "
                    "keterbatasan akumulasi kekayaan dan ketahanan ekonomi yang rendah.")

USER_TITLE = "Profil Keluarga:"
HEADINGS = ("[Demografi & Lokasi]", "[Kondisi Perumahan]", "[Kepemilikan Aset & Ternak]")
BULLETS = ("- Demografi & Lokasi: ", "- Kondisi Perumahan: ", "- Kepemilikan Aset & Ternak: ")
ANALYSIS_TITLE = "Analisis Kondisi:"
REASONING_PREFIX = "Reasoning: "
SCORE_PREFIX = "Skor Evaluasi: "
DECILE_PREFIX = "Desil Nasional: "

# Thresholds of the reasoning rules.
LARGE_FAMILY = 6
SMALL_FAMILY = 2
DIVERSE_ASSETS = 4

# ---------------------------------------------------------------------------------------------
# Column builders over the cleaned table (sentinels already filled)
# ---------------------------------------------------------------------------------------------


def c(name: str) -> Column:
    """A column of the cleaned table."""
    return F.col(name)


def place(name: str) -> Column:
    """A place name for the narrative: stripped, defaulted when blank, title-cased."""
    return title_case(text_or_default(c(name), PLACE_DEFAULTS[name]), keep=TEXT_FILL)


def size_phrase() -> Column:
    """'<n> orang', or the unknown-size phrase for a missing size."""
    return integer_phrase(c(SIZE_COLUMN), " orang", SIZE_UNKNOWN, c(SIZE_COLUMN) == NUMERIC_FILL)


def area_phrase() -> Column:
    """'<a> meter persegi' (area truncated), or the unrecorded-area phrase."""
    return integer_phrase(c(AREA_COLUMN), " meter persegi", AREA_UNKNOWN,
                          c(AREA_COLUMN) == float(NUMERIC_FILL), positive_only=True)


def label(name: str) -> Column:
    """Codebook label of a coded column, 'tidak diketahui' when unknown."""
    return decode(c(name), CODEBOOKS[name], UNKNOWN_LABEL)


def subsidy_set(name: str) -> Column:
    """True when the subsidy flag, stripped and upper-cased, is 'YA'."""
    return F.upper(strip_ws(c(name))) == SUBSIDY_YES


def subsidy_sentence() -> Column:
    """The subsidy sentence of the demographics paragraph."""
    items = [(subsidy_set(n), F.lit(t)) for n, t in zip(SUBSIDY_COLUMNS, SUBSIDY_LABELS)]
    return joined_list(items, " dan ", "Keluarga ini tercatat sebagai ", ".", NO_SUBSIDY)


def movable_sentence() -> Column:
    """The movable-assets sentence."""
    items = [(c(n) == 1, F.lit(t)) for n, t in MOVABLE_ASSETS]
    return joined_list(items, ", ", "Aset bergerak yang dimiliki: ", ".", NO_MOVABLE)


def fixed_sentence() -> Column:
    """The fixed-assets sentence."""
    items = [(c(n) == 1, F.lit(t)) for n, t in FIXED_ASSETS]
    return joined_list(items, ", ", "Memiliki aset tidak bergerak berupa: ", ".", NO_FIXED)


def livestock_sentence() -> Column:
    """The livestock sentence."""
    items = [(c(n) > 0, F.concat(c(n).cast("string"), F.lit(f" ekor {t}"))) for n, t in LIVESTOCK]
    return joined_list(items, ", ", "Hewan ternak yang dimiliki: ", ".", NO_LIVESTOCK)


def lighting_sentence() -> Column:
    """The lighting sentence, chosen by the raw lighting code."""
    code = c("sumber_penerangan_utama")
    light, power = label("sumber_penerangan_utama"), label("daya_terpasang")
    return first_match(
        [(code.isin(1, 2), F.concat(F.lit("Penerangan utama menggunakan "), light,
                                    F.lit(" dengan daya terpasang "), power, F.lit("."))),
         (code == 3, F.concat(F.lit("Penerangan utama menggunakan "), light, F.lit(".")))],
        otherwise=F.concat(F.lit("Penerangan utama bukan listrik ("), light, F.lit(").")))


def fuel_sentence() -> Column:
    """The cooking-fuel sentence, chosen by the raw fuel code."""
    code = c("bahan_bakar_utama_memasak")
    return F.when(code == 0, F.lit(NO_COOKING)).otherwise(
        F.concat(F.lit("Bahan bakar utama untuk memasak adalah "), label("bahan_bakar_utama_memasak"),
                 F.lit(".")))


def movable_count() -> Column:
    """Number of movable-asset flags equal to 1."""
    return count_true([c(n) == 1 for n, _ in MOVABLE_ASSETS])


def fixed_count() -> Column:
    """Number of fixed-asset flags equal to 1."""
    return count_true([c(n) == 1 for n, _ in FIXED_ASSETS])


def size_band() -> Column:
    """'large', 'small' or 'medium' by household size; NULL when the size is missing."""
    n = c(SIZE_COLUMN)
    return F.when(n != NUMERIC_FILL, first_match(
        [(n >= LARGE_FAMILY, F.lit("large")), (n <= SMALL_FAMILY, F.lit("small"))], F.lit("medium")))


def asset_tier(movable: Column, fixed: Column) -> Column:
    """'none', 'diverse' or 'limited' by owned asset counts."""
    return first_match([((movable == 0) & (fixed == 0), F.lit("none")),
                        (movable + fixed >= DIVERSE_ASSETS, F.lit("diverse"))], F.lit("limited"))


def score_text() -> Column:
    """The score with two decimals, or 'tidak tersedia' when missing."""
    s = c(SCORE_COLUMN)
    return F.when(s == float(NUMERIC_FILL), F.lit(NOT_AVAILABLE)).otherwise(fixed2(s))


def decile_text() -> Column:
    """The decile as text, or 'tidak tersedia' when missing."""
    d = c(DECILE_COLUMN)
    return F.when(d == NUMERIC_FILL, F.lit(NOT_AVAILABLE)).otherwise(d.cast("string"))


def sentence_parts(clean: DataFrame, keys=("row_id",)) -> DataFrame:
    """Phrases, labels, sentences and counts of every cleaned row (one projection)."""
    cols = [c(k) for k in keys]
    cols += [place(n).alias(f"place_{n}") for n in PLACE_COLUMNS]
    cols += [label(n).alias(f"{n}_label") for n in CODEBOOKS]
    cols += [
        size_phrase().alias("size_phrase"), area_phrase().alias("area_phrase"),
        subsidy_sentence().alias("subsidy_sentence"), movable_sentence().alias("movable_sentence"),
        fixed_sentence().alias("fixed_sentence"), livestock_sentence().alias("livestock_sentence"),
        lighting_sentence().alias("lighting_sentence"), fuel_sentence().alias("fuel_sentence"),
        movable_count().alias("movable_count"), fixed_count().alias("fixed_count"),
        size_band().alias("size_band"), c(SIZE_COLUMN).alias("size"),
        score_text().alias("score_text"), decile_text().alias("decile_text"),
    ]
    cols += [subsidy_set(n).alias(f"{n}_set") for n in SUBSIDY_COLUMNS]
    return clean.select(*cols)


def _demographics() -> Column:
    return F.concat(
        F.lit("Keluarga ini berlokasi di Kelurahan "), c("place_kelurahan_desa"),
        F.lit(", Kecamatan "), c("place_kecamatan"), F.lit(", "), c("place_kabupaten_kota"),
        F.lit(", Provinsi "), c("place_provinsi"), F.lit(". Keluarga terdiri dari "),
        c("size_phrase"), F.lit(" anggota. "), c("subsidy_sentence"))


def _housing() -> Column:
    return F.concat(
        F.lit("Mereka menempati rumah berstatus "), c("status_kepemilikan_rumah_label"),
        F.lit(" dengan luas lantai "), c("area_phrase"), F.lit(". Jenis lantai: "),
        c("jenis_lantai_terluas_label"), F.lit("; dinding: "), c("jenis_dinding_terluas_label"),
        F.lit("; atap: "), c("jenis_atap_terluas_label"), F.lit(". Sumber air minum utama dari "),
        c("sumber_air_minum_utama_label"), F.lit(". "), c("lighting_sentence"), F.lit(" "),
        c("fuel_sentence"), F.lit(" Fasilitas BAB: "), c("fasilitas_bab_label"),
        F.lit(", dengan jenis kloset "), c("jenis_kloset_label"),
        F.lit(" dan pembuangan akhir tinja ke "), c("pembuangan_akhir_tinja_label"), F.lit("."))


def _assets() -> Column:
    return F.concat_ws(" ", c("movable_sentence"), c("fixed_sentence"), c("livestock_sentence"))


def _reasoning() -> Column:
    n = c("size").cast("string")
    size_sentence = first_match([
        (c("size_band") == "large", F.concat(
            F.lit("Jumlah anggota keluarga yang besar ("), n,
            F.lit(" orang) mengindikasikan beban ketergantungan tinggi yang menekan kapasitas "
                  "ekonomi rumah tangga."))),
        (c("size_band") == "small", F.concat(
            F.lit("Keluarga kecil ("), n,
            F.lit(" orang) memiliki beban ketergantungan rendah yang mendukung efisiensi pengeluaran."))),
        (c("size_band") == "medium", F.concat(
            F.lit("Komposisi keluarga ("), n,
            F.lit(" orang) tergolong sedang dengan beban ketergantungan yang moderat."))),
    ])
    subsidy = joined_list(
        [(c(f"{col}_set"), F.lit(t)) for col, t in zip(SUBSIDY_COLUMNS, SUBSIDY_SHORT_LABELS)],
        " dan ", "Tercatatnya keluarga sebagai ",
        " menunjukkan pengakuan formal sebagai kelompok rentan/miskin.", REASON_NO_SUBSIDY)
    m, f = c("movable_count"), c("fixed_count")
    counts = F.concat(m.cast("string"), F.lit(" aset bergerak, "), f.cast("string"),
                      F.lit(" aset tidak bergerak)"))
    tier = asset_tier(m, f)
    asset = first_match([
        (tier == "none", F.lit(REASON_NO_ASSETS)),
        (tier == "diverse", F.concat(F.lit("Kepemilikan aset yang relatif beragam ("), counts,
                                     F.lit(" berkontribusi positif terhadap skor kesejahteraan."))),
    ], F.concat(F.lit("Kepemilikan aset terbatas ("), counts,
                F.lit(" menunjukkan akumulasi kekayaan yang masih rendah.")))
    return join_nonnull([size_sentence, subsidy, asset])


def paragraphs(parts: DataFrame, keys=("row_id",)) -> DataFrame:
    """The three paragraphs, the reasoning and the target texts of every row."""
    return parts.select(
        *keys, _demographics().alias("demographics"), _housing().alias("housing"),
        _assets().alias("assets"), _reasoning().alias("reasoning"), "score_text", "decile_text")


def analysis_bullets() -> Column:
    """The three paragraphs as labelled bullet lines."""
    return F.concat_ws("\n", *[F.concat(F.lit(b), c(p)) for b, p in
                               zip(BULLETS, ("demographics", "housing", "assets"))])


def user_prompt() -> Column:
    """Title and the three paragraphs under bracketed headings."""
    return F.concat(
        F.lit(f"{USER_TITLE}\n\n{HEADINGS[0]}\n"), c("demographics"),
        F.lit(f"\n\n{HEADINGS[1]}\n"), c("housing"),
        F.lit(f"\n\n{HEADINGS[2]}\n"), c("assets"))


def assistant_response() -> Column:
    """Analysis bullets, reasoning, then the score and decile lines."""
    return F.concat(
        F.lit(f"{ANALYSIS_TITLE}\n"), analysis_bullets(),
        F.lit(f"\n\n{REASONING_PREFIX}"), c("reasoning"),
        F.lit(f"\n\n{SCORE_PREFIX}"), c("score_text"),
        F.lit(f"\n{DECILE_PREFIX}"), c("decile_text"))


def narrate(clean: DataFrame, keys=("row_id",)) -> DataFrame:
    """Keys, user_content and assistant_content for every cleaned household row.

    Both texts start and end with fixed non-blank wording, so they are already stripped.
    """
    compile_wide_rows(clean.sparkSession)
    keys = tuple(keys)
    blocks = paragraphs(sentence_parts(clean, keys), keys)
    return blocks.select(*keys, user_prompt().alias("user_content"),
                         assistant_response().alias("assistant_content"))
