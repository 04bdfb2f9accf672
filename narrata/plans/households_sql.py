"""DuckDB SQL stating what the household jobs return, used by the tests as an independent check.

Each constant is one statement over a view named ``households``. The expressions are built from
the same preset data (codebooks, labels, wording) as the Spark jobs, but the logic is written
here a second time in SQL: CASE chains, ``concat_ws`` lists, RE2 regular expressions, and list
lambdas for title case.
"""

from __future__ import annotations

from pyspark.sql import types as T

from narrata.presets import household as H

# White space for the strip rule in RE2 syntax: Unicode space separators, ASCII white space,
# the separators 0x1C-0x1F, next-line and the line/paragraph separators.
WS_CLASS = r"[\s\p{Zs}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def fill(name: str) -> str:
    t = H.survey_type(name)
    if isinstance(t, T.StringType):
        return f"coalesce({name}, '{H.TEXT_FILL}') AS {name}"
    if isinstance(t, T.DoubleType):
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN -1.0 ELSE {name} END AS {name}"
    return f"coalesce({name}, -1) AS {name}"


def case(expr: str, mapping: dict, default: str) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {expr} {arms} ELSE '{default}' END"


def label(n: str) -> str:
    return case(n, H.CODEBOOKS[n], H.UNKNOWN_LABEL)


def listed(items, sep: str, prefix: str, suffix: str, none_text: str) -> str:
    joined = f"concat_ws('{sep}', " + ", ".join(f"CASE WHEN {cond} THEN {text} END" for cond, text in items) + ")"
    return f"CASE WHEN {joined} = '' THEN '{none_text}' ELSE '{prefix}' || {joined} || '{suffix}' END"


def subsidy_set(col: str) -> str:
    return f"upper({strip(col)}) = '{H.SUBSIDY_YES}'"


def place(n: str) -> str:
    """A place name as the narrative prints it: stripped, defaulted, each letter run capitalised."""
    text = f"coalesce(nullif({strip(n)}, ''), '{H.PLACE_DEFAULTS[n]}')"
    runs = f"regexp_extract_all({text}, '\\p{{L}}+|\\P{{L}}+')"
    titled = f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || lower(x[2:])), '')"
    return f"CASE WHEN {text} = '{H.TEXT_FILL}' THEN {text} ELSE {titled} END"


KEPT = [n for n in H.SURVEY_COLUMNS if n not in H.POLICY.drop]
PSEUDONYM = "'NKK-' || coalesce(upper(substr(sha256({c}), 1, 8)), 'UNKNOWN')"
MASKED = "'PLN-' || coalesce(repeat('X', greatest(length({c}) - 4, 4)) || right({c}, 4), 'UNKNOWN')"
CLEAN_SELECT = ", ".join(
    ["row_id", PSEUDONYM.format(c=H.CARD_COLUMN) + f" AS {H.CARD_COLUMN}",
     MASKED.format(c=H.ACCOUNT_COLUMN) + f" AS {H.ACCOUNT_COLUMN}",
     f"'{H.POLICY.redact[H.NAME_COLUMN]}' AS {H.NAME_COLUMN}"]
    + [fill(n) for n in KEPT if n not in (H.CARD_COLUMN, H.ACCOUNT_COLUMN, H.NAME_COLUMN)])
CLEAN = f"WITH clean AS (SELECT {CLEAN_SELECT} FROM households) "

# Column expressions over the cleaned table.
SIZE = (f"CASE WHEN {H.SIZE_COLUMN} = -1 THEN '{H.SIZE_UNKNOWN}' "
        f"ELSE {H.SIZE_COLUMN}::VARCHAR || ' orang' END")
AREA = (f"CASE WHEN {H.AREA_COLUMN} = -1 OR trunc({H.AREA_COLUMN}) <= 0 THEN '{H.AREA_UNKNOWN}' "
        f"ELSE trunc({H.AREA_COLUMN})::BIGINT::VARCHAR || ' meter persegi' END")
SUBSIDY = listed([(subsidy_set(n), f"'{t}'") for n, t in zip(H.SUBSIDY_COLUMNS, H.SUBSIDY_LABELS)],
                 " dan ", "Keluarga ini tercatat sebagai ", ".", H.NO_SUBSIDY)
MOVABLE = listed([(f"{n} = 1", f"'{t}'") for n, t in H.MOVABLE_ASSETS], ", ",
                 "Aset bergerak yang dimiliki: ", ".", H.NO_MOVABLE)
FIXED = listed([(f"{n} = 1", f"'{t}'") for n, t in H.FIXED_ASSETS], ", ",
               "Memiliki aset tidak bergerak berupa: ", ".", H.NO_FIXED)
LIVESTOCK = listed([(f"{n} > 0", f"{n}::VARCHAR || ' ekor {t}'") for n, t in H.LIVESTOCK], ", ",
                   "Hewan ternak yang dimiliki: ", ".", H.NO_LIVESTOCK)
MOVABLE_COUNT = "(" + " + ".join(f"({n} = 1)::INT" for n, _ in H.MOVABLE_ASSETS) + ")"
FIXED_COUNT = "(" + " + ".join(f"({n} = 1)::INT" for n, _ in H.FIXED_ASSETS) + ")"
LIGHTING = (
    "CASE WHEN sumber_penerangan_utama IN (1, 2) THEN 'Penerangan utama menggunakan ' || "
    f"{label('sumber_penerangan_utama')} || ' dengan daya terpasang ' || {label('daya_terpasang')} || '.' "
    "WHEN sumber_penerangan_utama = 3 THEN 'Penerangan utama menggunakan ' || "
    f"{label('sumber_penerangan_utama')} || '.' ELSE 'Penerangan utama bukan listrik (' || "
    f"{label('sumber_penerangan_utama')} || ').' END")
FUEL = (f"CASE WHEN bahan_bakar_utama_memasak = 0 THEN '{H.NO_COOKING}' ELSE "
        f"'Bahan bakar utama untuk memasak adalah ' || {label('bahan_bakar_utama_memasak')} || '.' END")
SIZE_BAND = (f"CASE WHEN {H.SIZE_COLUMN} = -1 THEN NULL WHEN {H.SIZE_COLUMN} >= {H.LARGE_FAMILY} THEN 'large' "
             f"WHEN {H.SIZE_COLUMN} <= {H.SMALL_FAMILY} THEN 'small' ELSE 'medium' END")
ASSET_TIER = (f"CASE WHEN {MOVABLE_COUNT} = 0 AND {FIXED_COUNT} = 0 THEN 'none' "
              f"WHEN {MOVABLE_COUNT} + {FIXED_COUNT} >= {H.DIVERSE_ASSETS} THEN 'diverse' ELSE 'limited' END")
SCORE = f"CASE WHEN {H.SCORE_COLUMN} = -1 THEN '{H.NOT_AVAILABLE}' ELSE printf('%.2f', {H.SCORE_COLUMN}) END"
DECILE = f"CASE WHEN {H.DECILE_COLUMN} = -1 THEN '{H.NOT_AVAILABLE}' ELSE {H.DECILE_COLUMN}::VARCHAR END"

DEMOGRAPHICS = (
    "'Keluarga ini berlokasi di Kelurahan ' || " + place("kelurahan_desa") + " || ', Kecamatan ' || "
    + place("kecamatan") + " || ', ' || " + place("kabupaten_kota") + " || ', Provinsi ' || "
    + place("provinsi") + f" || '. Keluarga terdiri dari ' || {SIZE} || ' anggota. ' || {SUBSIDY}")
HOUSING = (
    "'Mereka menempati rumah berstatus ' || " + label("status_kepemilikan_rumah")
    + f" || ' dengan luas lantai ' || {AREA} || '. Jenis lantai: ' || " + label("jenis_lantai_terluas")
    + " || '; dinding: ' || " + label("jenis_dinding_terluas") + " || '; atap: ' || "
    + label("jenis_atap_terluas") + " || '. Sumber air minum utama dari ' || "
    + label("sumber_air_minum_utama") + f" || '. ' || {LIGHTING} || ' ' || {FUEL} || "
    + "' Fasilitas BAB: ' || " + label("fasilitas_bab") + " || ', dengan jenis kloset ' || "
    + label("jenis_kloset") + " || ' dan pembuangan akhir tinja ke ' || "
    + label("pembuangan_akhir_tinja") + " || '.'")
ASSETS = f"{MOVABLE} || ' ' || {FIXED} || ' ' || {LIVESTOCK}"
REASONING = (
    f"concat_ws(' ', CASE WHEN {H.SIZE_COLUMN} = -1 THEN NULL "
    f"WHEN {H.SIZE_COLUMN} >= {H.LARGE_FAMILY} THEN 'Jumlah anggota keluarga yang besar (' || {H.SIZE_COLUMN} "
    "|| ' orang) mengindikasikan beban ketergantungan tinggi yang menekan kapasitas ekonomi rumah tangga.' "
    f"WHEN {H.SIZE_COLUMN} <= {H.SMALL_FAMILY} THEN 'Keluarga kecil (' || {H.SIZE_COLUMN} || ' orang) "
    "memiliki beban ketergantungan rendah yang mendukung efisiensi pengeluaran.' "
    f"ELSE 'Komposisi keluarga (' || {H.SIZE_COLUMN} || ' orang) tergolong sedang dengan beban "
    "ketergantungan yang moderat.' END, "
    + listed([(subsidy_set(n), f"'{t}'") for n, t in zip(H.SUBSIDY_COLUMNS, H.SUBSIDY_SHORT_LABELS)],
             " dan ", "Tercatatnya keluarga sebagai ",
             " menunjukkan pengakuan formal sebagai kelompok rentan/miskin.", H.REASON_NO_SUBSIDY)
    + f", CASE WHEN {MOVABLE_COUNT} = 0 AND {FIXED_COUNT} = 0 THEN '{H.REASON_NO_ASSETS}' "
    f"WHEN {MOVABLE_COUNT} + {FIXED_COUNT} >= {H.DIVERSE_ASSETS} THEN 'Kepemilikan aset yang relatif beragam (' "
    f"|| {MOVABLE_COUNT} || ' aset bergerak, ' || {FIXED_COUNT} || ' aset tidak bergerak) berkontribusi "
    "positif terhadap skor kesejahteraan.' ELSE 'Kepemilikan aset terbatas (' || "
    f"{MOVABLE_COUNT} || ' aset bergerak, ' || {FIXED_COUNT} || ' aset tidak bergerak) menunjukkan "
    "akumulasi kekayaan yang masih rendah.' END)")
BULLETS = (f"'{H.BULLETS[0]}' || {DEMOGRAPHICS} || chr(10) || '{H.BULLETS[1]}' || {HOUSING} || chr(10) "
           f"|| '{H.BULLETS[2]}' || {ASSETS}")
USER = (f"'{H.USER_TITLE}' || chr(10) || chr(10) || '{H.HEADINGS[0]}' || chr(10) || {DEMOGRAPHICS} || chr(10) "
        f"|| chr(10) || '{H.HEADINGS[1]}' || chr(10) || {HOUSING} || chr(10) || chr(10) || '{H.HEADINGS[2]}' "
        f"|| chr(10) || {ASSETS}")
ASSISTANT = (f"'{H.ANALYSIS_TITLE}' || chr(10) || {BULLETS} || chr(10) || chr(10) || '{H.REASONING_PREFIX}' "
             f"|| {REASONING} || chr(10) || chr(10) || '{H.SCORE_PREFIX}' || {SCORE} || chr(10) "
             f"|| '{H.DECILE_PREFIX}' || {DECILE}")


def over_clean(*columns: str) -> str:
    return CLEAN + "SELECT row_id, " + ", ".join(columns) + " FROM clean"


# Columns of the survey table with NULL (or NaN) replaced by the sentinels.
FILL_MISSING = "SELECT row_id, " + ", ".join(fill(n) for n in H.SURVEY_COLUMNS) + " FROM households"
# The table without region codes and address.
DROP_COLUMNS = "SELECT row_id, " + ", ".join(KEPT) + " FROM households"
# Card-number pseudonyms, masked accounts and redacted names.
PII_HASH = f"SELECT row_id, {PSEUDONYM.format(c=H.CARD_COLUMN)} AS nkk_pseudonym FROM households"
PII_MASK = f"SELECT row_id, {MASKED.format(c=H.ACCOUNT_COLUMN)} AS pln_masked FROM households"
PII_REDACT = f"SELECT row_id, '{H.POLICY.redact[H.NAME_COLUMN]}' AS name_redacted FROM households"
# The cleaned table.
CLEAN_TABLE = f"SELECT {CLEAN_SELECT} FROM households"
# Missing values per raw column, with the column's schema position.
MISSING_PROFILE = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 2} AS position, "
    + (f"count(*) FILTER (WHERE {n} IS NULL OR isnan({n}))" if H.survey_type(n) == T.DoubleType()
       else f"count(*) FILTER (WHERE {n} IS NULL)")
    + "::BIGINT AS n_missing FROM households HAVING n_missing > 0"
    for i, n in enumerate(H.SURVEY_COLUMNS))
# The missing-value report lines.
MISSING_REPORT = (
    f"WITH p AS ({MISSING_PROFILE}), body AS (SELECT (row_number() OVER (ORDER BY n_missing DESC, "
    "position) + 2)::INT AS line_no, printf('  %-45s: %8d baris', column_name, n_missing) AS text FROM p) "
    "SELECT 1 AS line_no, '=== LAPORAN MISSING VALUES (PER KOLOM) ===' AS text UNION ALL "
    "SELECT 2, '' UNION ALL SELECT * FROM body UNION ALL "
    "SELECT 3, 'Tidak ada missing values yang ditemukan.' WHERE NOT EXISTS (SELECT 1 FROM p)")
# Pseudonyms shared by different card numbers.
PSEUDONYM_COLLISIONS = (
    f"SELECT {PSEUDONYM.format(c=H.CARD_COLUMN)} AS nkk_pseudonym, "
    "count(DISTINCT nomor_kartu_keluarga)::BIGINT AS n_cards FROM households "
    "WHERE nomor_kartu_keluarga IS NOT NULL GROUP BY 1 HAVING count(DISTINCT nomor_kartu_keluarga) >= 2")
# Narrative pieces and paragraphs.
DECODE_CODES = over_clean(*[f"{label(n)} AS {n}_label" for n in H.CODEBOOKS])
TEXT_OR_DEFAULT = over_clean(*[f"coalesce(nullif({strip(n)}, ''), '{H.PLACE_DEFAULTS[n]}') AS {n}"
                               for n in H.PLACE_COLUMNS])
TITLE_CASE = over_clean(*[f"{place(n)} AS {n}" for n in H.PLACE_COLUMNS])
QUANTITY_PHRASE = over_clean(f"{SIZE} AS size_phrase", f"{AREA} AS area_phrase")
FLAG_LIST = over_clean(f"{SUBSIDY} AS subsidy_sentence", f"{MOVABLE} AS movable_sentence",
                       f"{FIXED} AS fixed_sentence")
COUNT_LIST = over_clean(f"{LIVESTOCK} AS livestock_sentence")
CONDITIONAL_SENTENCE = over_clean(f"{LIGHTING} AS lighting_sentence", f"{FUEL} AS fuel_sentence")
FLAG_COUNT = over_clean(f"{MOVABLE_COUNT}::INT AS movable_count", f"{FIXED_COUNT}::INT AS fixed_count")
THRESHOLD_RULES = over_clean(f"{SIZE_BAND} AS size_band", f"{ASSET_TIER} AS asset_tier")
FORMAT_TARGETS = over_clean(f"{SCORE} AS score_text", f"{DECILE} AS decile_text")
NARRATE_DEMOGRAPHICS = over_clean(f"{DEMOGRAPHICS} AS text")
NARRATE_HOUSING = over_clean(f"{HOUSING} AS text")
NARRATE_ASSETS = over_clean(f"{ASSETS} AS text")
REASONING_TEXT = over_clean(f"{REASONING} AS text")
ANALYSIS_BULLETS = over_clean(f"{BULLETS} AS text")
USER_PROMPT = over_clean(f"{USER} AS text")
ASSISTANT_RESPONSE = over_clean(f"{ASSISTANT} AS text")
NARRATE_TABLE = over_clean(f"{USER} AS user_content", f"{ASSISTANT} AS assistant_content")
