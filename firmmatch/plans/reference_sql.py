"""DuckDB SQL stating what several jobs return, over views named like the input tables.

Tests run these on DuckDB and compare with the Spark jobs. The SQL is written directly from
the rules (unpruned blocking, plain UNION of passes, window top-1), not from the Spark plans.
"""

_SUFFIXES = "incorporated|inc|llc|corporation|corp|company|co|ltd|lp|llp"
_ABBREVIATIONS = [
    ("northwest", "nw"), ("northeast", "ne"), ("southwest", "sw"), ("southeast", "se"),
    ("street", "st"), ("avenue", "ave"), ("boulevard", "blvd"), ("road", "rd"), ("drive", "dr"),
    ("lane", "ln"), ("parkway", "pkwy"), ("highway", "hwy"), ("suite", "ste"),
]


def _clean(x: str) -> str:
    lowered = f"translate(coalesce({x}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_replace(regexp_replace({lowered}, '[^a-z0-9 ]', ' ', 'g'), ' {{2,}}', ' ', 'g')"


def _name(x: str) -> str:
    s = f"regexp_replace(trim({_clean(x)}, ' '), '^the ', '')"
    s = f"regexp_replace(regexp_replace({s}, ' ({_SUFFIXES})$', ''), ' ({_SUFFIXES})$', '')"
    return f"trim(regexp_replace({s}, ' {{2,}}', ' ', 'g'), ' ')"


def _address(x: str) -> str:
    s = f"(' ' || {_clean(x)} || ' ')"
    for word, abbr in _ABBREVIATIONS:
        s = f"replace({s}, ' {word} ', ' {abbr} ')"
    return f"trim(regexp_replace({s}, ' {{2,}}', ' ', 'g'), ' ')"


def _digits(x: str) -> str:
    return f"nullif(regexp_replace({x}, '[^0-9]', '', 'g'), '')"


def _keys(name: str, address: str, city: str, state: str, zip_: str, phone: str, web: str) -> str:
    domain = f"lower(trim({web}, ' '))"
    domain = f"regexp_replace(regexp_replace({domain}, '^https?://', ''), '^www\\.', '')"
    domain = f"nullif(regexp_replace({domain}, '[/?#](.|\\n)*$', ''), '')"
    return (
        f"{_name(name)} AS name_norm, {_address(address)} AS address_norm, "
        f"nullif(lower(trim({city}, ' ')), '') AS city_norm, nullif(upper(trim({state}, ' ')), '') AS state_norm, "
        f"left({_digits(zip_)}, 5) AS zip5, right({_digits(phone)}, 10) AS phone10, {domain} AS web_domain"
    )


_RECORD_ADDRESS = "trim(coalesce(address_1, '') || ' ' || coalesce(address_2, '') || ' ' || coalesce(address_3, ''), ' ')"

STAGING = f"""
alias_norm AS (
  SELECT {_name('alias')} AS alias_norm, nullif({_name('canonical_name')}, '') AS target FROM company_alias
),
alias_map AS (
  SELECT alias_norm, min(target) AS target FROM alias_norm
  GROUP BY alias_norm HAVING count(DISTINCT target) = 1
),
records AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_num) AS copy_no FROM incoming_list)
  WHERE copy_no = 1
),
m0 AS (
  SELECT c.*, {_keys('company_name', 'address', 'city', 'state', 'zip', 'phone_number', 'website')} FROM crm_company c
),
stg_company AS (
  SELECT m0.*, coalesce(a.target, m0.name_norm) AS name_match,
         nullif(regexp_extract(m0.address_norm, '^[0-9]+', 0), '') AS street_num
  FROM m0 LEFT JOIN alias_map a ON a.alias_norm = m0.name_norm
),
r0 AS (
  SELECT r.*, source_file || '-' || CASE WHEN row_num < 1000 THEN lpad(CAST(row_num AS VARCHAR), 3, '0')
                                          ELSE CAST(row_num AS VARCHAR) END AS record_key,
         {_keys('company_name', _RECORD_ADDRESS, 'city', 'state', 'zip', 'primary_phone_number', 'website')}
  FROM records r
),
stg_records AS (
  SELECT r0.*, coalesce(a.target, r0.name_norm) AS name_match,
         nullif(regexp_extract(r0.address_norm, '^[0-9]+', 0), '') AS street_num
  FROM r0 LEFT JOIN alias_map a ON a.alias_norm = r0.name_norm
),
targets AS (
  SELECT CAST(company_id AS VARCHAR) AS target_id, 'crm' AS target_kind, NULL AS target_file, NULL AS t_row,
         company_name AS target_name, address AS target_address,
         name_match, address_norm, zip5, city_norm, state_norm, street_num, phone10, web_domain
  FROM stg_company
  UNION ALL
  SELECT record_key, 'purchased', source_file, row_num, company_name, address_1,
         name_match, address_norm, zip5, city_norm, state_norm, street_num, phone10, web_domain
  FROM stg_records
)"""

_PASS_CONDITIONS = {
    "zip": "r.zip5 = t.zip5",
    "locality": "r.city_norm = t.city_norm AND r.state_norm = t.state_norm",
    "phone": "r.phone10 = t.phone10",
    "domain": "r.web_domain = t.web_domain",
}

_EARLIER = "(t.target_kind = 'crm' OR t.target_file < r.source_file OR (t.target_file = r.source_file AND t.t_row < r.row_num))"


def block_pass(name: str, earlier: str = _EARLIER) -> str:
    """Pairs of one blocking pass."""
    return (
        f"SELECT r.record_key, t.target_id, t.target_kind FROM stg_records r JOIN targets t "
        f"ON {_PASS_CONDITIONS[name]} AND {earlier}"
    )


def _scored(staging: str, earlier: str) -> str:
    passes = " UNION ".join(block_pass(p, earlier) for p in _PASS_CONDITIONS)
    return staging + ",\ncandidates AS (\n  " + passes + "\n)," + _SCORING


_SCORING = """
signals AS (
  SELECT r.record_key, r.source_file, r.company_name, r.address_1, r.city, r.state, r.zip,
    CASE WHEN t.target_kind = 'crm' THEN 'crm' WHEN t.target_file = r.source_file THEN 'within_file'
         ELSE 'cross_file' END AS matched_side,
    t.target_id AS matched_id, t.target_kind AS matched_kind, t.target_name AS matched_name,
    t.target_address AS matched_address,
    CASE WHEN r.name_match = '' OR t.name_match = '' THEN 0.0
         ELSE jaro_winkler_similarity(r.name_match, t.name_match) END AS name_sim,
    CASE WHEN r.address_norm = '' OR t.address_norm = '' THEN 0.0
         ELSE jaro_winkler_similarity(r.address_norm, t.address_norm) END AS addr_sim,
    r.zip5 = t.zip5 AS zip_match,
    (r.city_norm = t.city_norm AND r.state_norm = t.state_norm) AS city_match,
    CASE WHEN r.street_num IS NULL THEN false ELSE r.street_num = t.street_num END AS street_match,
    r.phone10 = t.phone10 AS phone_match,
    r.web_domain = t.web_domain AS domain_match
  FROM candidates c JOIN stg_records r USING (record_key)
  JOIN targets t ON t.target_id = c.target_id AND t.target_kind = c.target_kind
),
scored AS (
  SELECT *, CASE WHEN
      (coalesce(name_sim >= 0.85, false) AND (coalesce(zip_match, false) OR coalesce(city_match, false))
        AND coalesce(street_match, false) AND coalesce(addr_sim >= 0.70, false))
   OR ((coalesce(phone_match, false) OR coalesce(domain_match, false)) AND coalesce(name_sim >= 0.80, false)
        AND coalesce(street_match, false))
    THEN 'duplicate' END AS match_class
  FROM signals
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY
        CASE matched_side WHEN 'crm' THEN 0 WHEN 'cross_file' THEN 1 ELSE 2 END,
        name_sim DESC, matched_id) AS pick
    FROM scored WHERE match_class = 'duplicate')
  WHERE pick = 1
)"""

SCORED = _scored(STAGING, _EARLIER)

RECORD_STATUS = "WITH " + SCORED + """
SELECT r.record_key, r.source_file, r.company_name, r.address_1, r.address_2, r.address_3, r.city, r.state,
  r.zip, r.website, r.primary_phone_number, r.phone10,
  CASE b.matched_side WHEN 'crm' THEN 'duplicate_of_crm' WHEN 'cross_file' THEN 'duplicate_cross_file'
       WHEN 'within_file' THEN 'duplicate_within_file' ELSE 'new' END AS status,
  b.matched_id, b.matched_name
FROM stg_records r LEFT JOIN best b USING (record_key)
ORDER BY r.record_key"""

SCORED_PAIRS = "WITH " + SCORED + """
SELECT record_key, source_file, company_name, address_1, city, state, zip, matched_side, matched_id, matched_name,
  matched_address, name_sim, addr_sim, zip_match, city_match, street_match, phone_match, domain_match, match_class
FROM scored"""

SCORED_PAIRS_DUPLICATES = SCORED_PAIRS + " WHERE match_class = 'duplicate'"

DUPLICATE_REPORT = "WITH " + SCORED + """
SELECT record_key, source_file, company_name, address_1, city, state, zip, matched_id, matched_name,
  matched_address, round(name_sim * 1000) / 1000 AS name_similarity, round(addr_sim * 1000) / 1000 AS address_similarity,
  phone_match, domain_match, match_class
FROM scored WHERE match_class = 'duplicate' ORDER BY record_key, matched_id"""

CANDIDATE_PAIRS = "WITH " + STAGING + """,
passes AS (
""" + "\n  UNION ALL\n".join(block_pass(p) for p in _PASS_CONDITIONS) + """
)
SELECT record_key, target_id, target_kind, count(*) AS passes FROM passes GROUP BY ALL"""

STAGE_RECORDS = "WITH " + STAGING + """
SELECT record_key, source_file, row_num, name_norm, address_norm, city_norm, state_norm, zip5, phone10, web_domain,
  name_match, street_num FROM stg_records"""

STAGE_MASTER = "WITH " + STAGING + """
SELECT company_id, name_norm, address_norm, city_norm, state_norm, zip5, phone10, web_domain, name_match, street_num
FROM stg_company"""

ASSIGN_IDS = "WITH " + SCORED + """,
status AS (
  SELECT r.record_key, r.source_file, r.row_num FROM stg_records r LEFT JOIN best b USING (record_key)
  WHERE b.record_key IS NULL
)
SELECT record_key, coalesce((SELECT max(company_id) FROM crm_company), 0)
  + row_number() OVER (ORDER BY source_file, row_num) AS company_id
FROM status"""

BY_QUERY = {
    "stage_master": STAGE_MASTER,
    "stage_records": STAGE_RECORDS,
    "candidate_pairs": CANDIDATE_PAIRS,
    "scored_pairs": SCORED_PAIRS,
    "scored_pairs_duplicates": SCORED_PAIRS_DUPLICATES,
    "duplicate_report": DUPLICATE_REPORT,
    "record_status": RECORD_STATUS,
    "assign_ids": ASSIGN_IDS,
}


def _distinct_values(select_a: str, select_b: str, col: str, expr: str, out: str) -> str:
    return f"SELECT {col}, {expr} AS {out} FROM (SELECT {select_a} AS {col} FROM crm_company UNION SELECT {select_b} FROM incoming_list)"


NORMALIZE_NAMES = _distinct_values("company_name", "company_name", "company_name", _name("company_name"), "name_norm")
NORMALIZE_ADDRESSES = _distinct_values("address", "address_1", "address", _address("address"), "address_norm")
NORMALIZE_ZIPS = _distinct_values("zip", "zip", "zip", f"left({_digits('zip')}, 5)", "zip5")
NORMALIZE_PHONES = _distinct_values("phone_number", "primary_phone_number", "phone", f"right({_digits('phone')}, 10)", "phone10")
EXTRACT_DOMAINS = (
    "SELECT website, nullif(regexp_replace(regexp_replace(regexp_replace(lower(trim(website, ' ')), '^https?://', ''), "
    "'^www\\.', ''), '[/?#](.|\\n)*$', ''), '') AS web_domain "
    "FROM (SELECT website FROM crm_company UNION SELECT website FROM incoming_list)"
)
NORMALIZE_LOCALITY = (
    "SELECT city, state, nullif(lower(trim(city, ' ')), '') AS city_norm, nullif(upper(trim(state, ' ')), '') AS state_norm "
    "FROM (SELECT city, state FROM crm_company UNION SELECT city, state FROM incoming_list)"
)
FORMAT_PHONES = (
    "SELECT phone_number, CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 10 THEN "
    "'(' || substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 1, 3) || ') ' || "
    "substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 4, 3) || '-' || "
    "substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 7, 4) ELSE phone_number END AS phone_display "
    "FROM (SELECT DISTINCT phone_number FROM crm_company)"
)
TIDY_MASTER = (
    "SELECT company_id, trim(regexp_replace(coalesce(company_name, ''), ' {2,}', ' ', 'g'), ' ') AS company_name, "
    "trim(regexp_replace(coalesce(address, ''), ' {2,}', ' ', 'g'), ' ') AS address, trim(city, ' ') AS city, "
    "upper(trim(state, ' ')) AS state, trim(zip, ' ') AS zip, phone_number, website, primary_contact FROM crm_company"
)
_KEY = "source_file || '-' || CASE WHEN row_num < 1000 THEN lpad(CAST(row_num AS VARCHAR), 3, '0') ELSE CAST(row_num AS VARCHAR) END"
ADD_RECORD_KEYS = f"SELECT source_file, row_num, {_KEY} AS record_key FROM (SELECT DISTINCT source_file, row_num FROM incoming_list)"
CHECK_UNIQUE = f"SELECT {_KEY} AS record_key, count(*) AS occurrences FROM incoming_list GROUP BY 1 HAVING count(*) > 1"
CHECK_NOT_NULL = (
    f"SELECT {_KEY} AS record_key, source_file, row_num FROM (SELECT DISTINCT source_file, row_num, company_name FROM incoming_list) "
    "WHERE company_name IS NULL"
)
CHECK_ISSUED_IDS = (
    "SELECT s.company_id, s.source_record_key, s.company_name AS snapshot_name, c.company_name AS master_name "
    "FROM company_snapshot s JOIN crm_company c USING (company_id) WHERE s.source <> 'crm_company'"
)
CHECK_MATCH_KEYS = "WITH " + STAGING + """
SELECT 'crm' AS side, CAST(company_id AS VARCHAR) AS offender FROM stg_company WHERE coalesce(name_match, '') = ''
UNION ALL
SELECT 'purchased', record_key FROM stg_records WHERE coalesce(name_match, '') = ''"""
NAIVE_IMPORT = "WITH " + STAGING + """,
rows AS (
  SELECT company_name, address, city, state, zip, phone_number, 'crm_company' AS source, name_match AS cluster_key FROM stg_company
  UNION ALL
  SELECT company_name, address_1, city, state, zip, primary_phone_number, source_file || '.csv', name_match FROM stg_records
)
SELECT *, count(*) OVER (PARTITION BY cluster_key) > 1 AS in_cluster FROM rows"""
FLAG_NAME_COLLISIONS = "WITH " + STAGING + """,
rows AS (
  SELECT name_match AS cluster_key, 1 AS m, 0 AS r FROM stg_company
  UNION ALL SELECT name_match, 0, 1 FROM stg_records
)
SELECT cluster_key, sum(m)::BIGINT AS master_rows, sum(r)::BIGINT AS record_rows, sum(m) + sum(r) > 1 AS in_cluster
FROM rows GROUP BY cluster_key"""
HOT_BLOCK_REPORT = "WITH " + STAGING + """,
keyed AS (
  SELECT 'zip' AS pass, zip5 AS block_key, target_kind FROM targets WHERE zip5 IS NOT NULL
  UNION ALL SELECT 'locality', city_norm || '|' || state_norm, target_kind FROM targets
    WHERE city_norm IS NOT NULL AND state_norm IS NOT NULL
  UNION ALL SELECT 'phone', phone10, target_kind FROM targets WHERE phone10 IS NOT NULL
  UNION ALL SELECT 'domain', web_domain, target_kind FROM targets WHERE web_domain IS NOT NULL
),
sizes AS (
  SELECT pass, block_key, count(*) FILTER (WHERE target_kind = 'crm') AS m,
         count(*) FILTER (WHERE target_kind = 'purchased') AS r
  FROM keyed GROUP BY ALL
)
SELECT pass, block_key, m AS master_rows, r AS record_rows, r * m + r * (r - 1) // 2 AS candidate_pairs
FROM sizes WHERE r > 0"""
BEST_MATCH = "WITH " + SCORED + """
SELECT record_key, matched_side, matched_id, matched_name, name_sim FROM best"""
DUPLICATE_TOTALS = "WITH " + SCORED + """
SELECT count(*) AS pairs, count(DISTINCT record_key) AS records FROM scored WHERE match_class = 'duplicate'"""
PENDING_FILES = (
    "SELECT source_file, file_name, arrived_at, row_number() OVER (ORDER BY source_file) AS queue_pos "
    "FROM list_files WHERE source_file NOT IN (SELECT source_file FROM load_ledger)"
)
LATE_FILE_REPORT = (
    "SELECT f.source_file, f.load_seq, l.arrived_at, count(*) AS overtaken_by FROM load_ledger f "
    "JOIN load_ledger g ON g.source_file > f.source_file AND g.load_seq < f.load_seq "
    "LEFT JOIN list_files l ON l.source_file = f.source_file GROUP BY ALL"
)
LOAD_DELTAS = (
    "SELECT run_id, run_at, action, companies_total, "
    "companies_total - lag(companies_total) OVER (ORDER BY run_at, run_id) AS total_delta FROM run_history"
)

BY_QUERY.update(
    {
        "normalize_names": NORMALIZE_NAMES,
        "normalize_addresses": NORMALIZE_ADDRESSES,
        "normalize_zips": NORMALIZE_ZIPS,
        "normalize_phones": NORMALIZE_PHONES,
        "extract_domains": EXTRACT_DOMAINS,
        "normalize_locality": NORMALIZE_LOCALITY,
        "format_phones": FORMAT_PHONES,
        "tidy_master": TIDY_MASTER,
        "add_record_keys": ADD_RECORD_KEYS,
        "check_unique": CHECK_UNIQUE,
        "check_not_null": CHECK_NOT_NULL,
        "check_issued_ids": CHECK_ISSUED_IDS,
        "check_match_keys": CHECK_MATCH_KEYS,
        "naive_import": NAIVE_IMPORT,
        "flag_name_collisions": FLAG_NAME_COLLISIONS,
        "hot_block_report": HOT_BLOCK_REPORT,
        "best_match": BEST_MATCH,
        "duplicate_totals": DUPLICATE_TOTALS,
        "pending_files": PENDING_FILES,
        "late_file_report": LATE_FILE_REPORT,
        "load_deltas": LOAD_DELTAS,
    }
)


# Load order: the ledger's files plus the first pending file (binary name order) with the next
# load_seq; "earlier" is (load_seq, row_num).
_LOADED_RECORDS = """records AS (
  SELECT * FROM (
    SELECT i.*, l.load_seq, row_number() OVER (PARTITION BY i.source_file, i.row_num) AS copy_no
    FROM incoming_list i JOIN (
      SELECT source_file, load_seq FROM load_ledger
      UNION ALL
      SELECT min(source_file), (SELECT coalesce(max(load_seq), 0) + 1 FROM load_ledger)
      FROM list_files WHERE source_file NOT IN (SELECT source_file FROM load_ledger)
    ) l USING (source_file))
  WHERE copy_no = 1
)"""
_LOAD_STAGING = (
    STAGING[: STAGING.index("records AS (")] + _LOADED_RECORDS + ",\n" + STAGING[STAGING.index("m0 AS (") :]
).replace("NULL AS target_file, NULL AS t_row,", "NULL AS target_file, NULL AS t_row, NULL AS t_seq,").replace(
    "SELECT record_key, 'purchased', source_file, row_num,", "SELECT record_key, 'purchased', source_file, row_num, load_seq,"
)
_LOAD_EARLIER = "(t.target_kind = 'crm' OR t.t_seq < r.load_seq OR (t.t_seq = r.load_seq AND t.t_row < r.row_num))"

LOAD_NEXT_LIST = "WITH " + _scored(_LOAD_STAGING, _LOAD_EARLIER) + """
SELECT r.record_key, r.source_file, r.row_num, r.load_seq,
  CASE b.matched_side WHEN 'crm' THEN 'duplicate_of_crm' WHEN 'cross_file' THEN 'duplicate_cross_file'
       WHEN 'within_file' THEN 'duplicate_within_file' ELSE 'new' END AS status,
  b.matched_id, b.matched_name
FROM stg_records r LEFT JOIN best b USING (record_key)"""

BY_QUERY["load_next_list"] = LOAD_NEXT_LIST
