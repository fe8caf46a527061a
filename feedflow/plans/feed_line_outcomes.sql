-- Outcome of every data line of the pending drop, written as plain SQL over
-- the feed tables (DuckDB dialect). Used to cross-check the Spark plan.
WITH named AS (
    SELECT file_path, file_size, modified_at,
           regexp_extract(file_path, '([^/]*)$', 1) AS base_name
    FROM feed_files
),
pieces AS (
    SELECT *, string_split(base_name, '_') AS parts FROM named
),
manifest AS (
    SELECT file_path, file_size, modified_at,
           CASE WHEN len(parts) < 2 THEN NULL
                WHEN regexp_matches(parts[2], '^\s*$') THEN NULL
                WHEN length(parts[2]) > 100 THEN NULL
                ELSE parts[2] END AS provider
    FROM pieces
    WHERE lower(base_name) LIKE '%.csv'
),
pending AS (
    SELECT m.* FROM manifest m
    WHERE m.provider IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM load_log l
          WHERE l.file_path = m.file_path AND l.started_at >= m.modified_at
            AND (l.last_step = 'complete' OR l.is_error))
),
lines AS (
    SELECT l.file_path, l.line_no, regexp_replace(l.raw_line, '\r$', '') AS raw_line, p.provider, p.modified_at
    FROM feed_lines l JOIN pending p USING (file_path)
    WHERE l.line_no >= 2
),
split AS (
    SELECT *, len(string_split(raw_line, '|')) AS n_fields,
           string_split(raw_line, '|')[1:15] AS f
    FROM lines
),
flagged AS (
    SELECT *, n_fields < 15 AS is_short,
           n_fields >= 15 AND list_max(list_transform(f, lambda x: length(x))) > 500 AS is_long
    FROM split
),
date_vals AS (
    SELECT DISTINCT trim(v, ' ') AS v FROM (
        SELECT f[5] AS v FROM flagged UNION ALL SELECT f[13] FROM flagged)
    WHERE v IS NOT NULL
),
date_parts AS (
    SELECT v,
        regexp_extract(v, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', ['y','m','d']) AS s1,
        regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['m','d','y']) AS s2,
        regexp_extract(v, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', ['y','m','d']) AS s3,
        regexp_extract(v, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', ['m','d','y']) AS s4,
        regexp_extract(v, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$', ['mon','d','y']) AS s5,
        regexp_extract(v, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', ['mon','d','y']) AS s6,
        regexp_extract(v, '^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$', ['d','mon','y']) AS s7,
        regexp_extract(v, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', ['y','m','d','hh','mi','ss']) AS s8,
        regexp_extract(v, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{2}):([0-9]{2})$', ['y','m','d','hh','mi','ss']) AS s9,
        regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$', ['m','d','y','hh','mi','ap']) AS s10,
        regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$', ['m','d','yy']) AS s11
    FROM date_vals
),
date_parsed AS (
    SELECT v, COALESCE(
        CASE WHEN s1.y <> '' AND try_cast(s1.y AS INT) >= 1 THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s1.y AS INT), try_cast(s1.m AS INT), try_cast(s1.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s2.y <> '' AND try_cast(s2.y AS INT) >= 1 THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s2.y AS INT), try_cast(s2.m AS INT), try_cast(s2.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s3.y <> '' AND try_cast(s3.y AS INT) >= 1 THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s3.y AS INT), try_cast(s3.m AS INT), try_cast(s3.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s4.y <> '' AND try_cast(s4.y AS INT) >= 1 THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s4.y AS INT), try_cast(s4.m AS INT), try_cast(s4.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s5.y <> '' AND try_cast(s5.y AS INT) >= 1 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(s5.mon)) IS NOT NULL
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s5.y AS INT), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(s5.mon)), try_cast(s5.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s6.y <> '' AND try_cast(s6.y AS INT) >= 1 AND list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(s6.mon)) IS NOT NULL
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s6.y AS INT), list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(s6.mon)), try_cast(s6.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s7.y <> '' AND try_cast(s7.y AS INT) >= 1 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(s7.mon)) IS NOT NULL
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s7.y AS INT), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(s7.mon)), try_cast(s7.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s8.y <> '' AND try_cast(s8.y AS INT) >= 1 AND try_cast(s8.hh AS INT) <= 23 AND try_cast(s8.mi AS INT) <= 59 AND try_cast(s8.ss AS INT) <= 59
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s8.y AS INT), try_cast(s8.m AS INT), try_cast(s8.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s9.y <> '' AND try_cast(s9.y AS INT) >= 1 AND try_cast(s9.hh AS INT) <= 23 AND try_cast(s9.mi AS INT) <= 59 AND try_cast(s9.ss AS INT) <= 59
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s9.y AS INT), try_cast(s9.m AS INT), try_cast(s9.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s10.y <> '' AND try_cast(s10.y AS INT) >= 1 AND try_cast(s10.hh AS INT) BETWEEN 1 AND 12 AND try_cast(s10.mi AS INT) <= 59
             THEN try_strptime(printf('%04d-%02d-%02d', try_cast(s10.y AS INT), try_cast(s10.m AS INT), try_cast(s10.d AS INT)), '%Y-%m-%d') END,
        CASE WHEN s11.yy <> ''
             THEN try_strptime(printf('%04d-%02d-%02d',
                      CASE WHEN try_cast(s11.yy AS INT) <= 49 THEN 2000 + try_cast(s11.yy AS INT) ELSE 1900 + try_cast(s11.yy AS INT) END,
                      try_cast(s11.m AS INT), try_cast(s11.d AS INT)), '%Y-%m-%d') END
    )::DATE AS d
    FROM date_parts
),
typed AS (
    SELECT x.file_path, x.line_no, x.raw_line, x.provider, x.modified_at, x.is_short, x.is_long,
        x.f[1] AS raw_id,
        CASE WHEN rtrim(x.f[1], ' ') IN ('', '0') THEN 'none'
             WHEN regexp_matches(trim(x.f[1], ' '), '^[-+]?[0-9]+$') AND try_cast(trim(x.f[1], ' ') AS BIGINT) IS NOT NULL THEN 'valid'
             WHEN regexp_matches(trim(x.f[1], ' '), '^[-+]?[$]?([0-9,]*[.]?[0-9]*|([0-9]+[.]?[0-9]*|[.][0-9]+)[eEdD][-+]?[0-9]+)$') THEN 'bad'
             ELSE 'none' END AS id_status,
        CASE WHEN rtrim(x.f[1], ' ') NOT IN ('', '0') AND regexp_matches(trim(x.f[1], ' '), '^[-+]?[0-9]+$')
             THEN try_cast(trim(x.f[1], ' ') AS BIGINT) END AS individual_id,
        CASE WHEN trim(x.f[2], ' ') <> '' THEN substring(trim(x.f[2], ' '), 1, 100) END AS first_name,
        CASE WHEN trim(x.f[3], ' ') <> '' THEN substring(trim(x.f[3], ' '), 1, 1) END AS middle_initial,
        CASE WHEN trim(x.f[4], ' ') <> '' THEN substring(trim(x.f[4], ' '), 1, 100) END AS last_name,
        CASE WHEN db.d >= DATE '1753-01-01' THEN db.d END AS date_of_birth,
        CASE WHEN upper(trim(x.f[6], ' ')) IN ('F', 'M') THEN trim(x.f[6], ' ') END AS sex_at_birth,
        CASE WHEN trim(x.f[7], ' ') <> '' THEN substring(trim(x.f[7], ' '), 1, 100) END AS address_line1,
        CASE WHEN trim(x.f[8], ' ') <> '' THEN substring(trim(x.f[8], ' '), 1, 100) END AS address_line2,
        CASE WHEN trim(x.f[9], ' ') <> '' THEN substring(trim(x.f[9], ' '), 1, 100) END AS address_city,
        CASE WHEN trim(x.f[10], ' ') <> '' THEN substring(trim(x.f[10], ' '), 1, 2) END AS address_state,
        CASE WHEN trim(x.f[11], ' ') <> '' THEN substring(trim(x.f[11], ' '), 1, 5) END AS address_zip,
        CASE WHEN trim(x.f[12], ' ') <> '' THEN substring(trim(x.f[12], ' '), 1, 200) END AS vaccine_name,
        dv.d AS vaccination_date,
        CASE WHEN trim(x.f[14], ' ') <> '' THEN substring(trim(x.f[14], ' '), 1, 100) END AS location_name,
        CASE WHEN trim(x.f[15], ' ') <> '' THEN substring(trim(x.f[15], ' '), 1, 100) END AS dose_number
    FROM flagged x
    LEFT JOIN date_parsed db ON db.v = trim(x.f[5], ' ')
    LEFT JOIN date_parsed dv ON dv.v = trim(x.f[13], ' ')
),
vmatch AS (
    SELECT t.file_path, t.line_no, v.vaccine_id
    FROM typed t JOIN vaccines v ON lower(rtrim(v.vaccine_name, ' ')) = lower(rtrim(t.vaccine_name, ' '))
    WHERE NOT t.is_short AND NOT t.is_long
),
smatch AS (
    SELECT t.file_path, t.line_no, s.location_id
    FROM typed t JOIN vax_sites s ON lower(rtrim(s.location_name, ' ')) = lower(rtrim(t.location_name, ' '))
    WHERE NOT t.is_short AND NOT t.is_long
),
expanded AS (
    SELECT t.*, vm.vaccine_id, sm.location_id, TRUE AS has_v, TRUE AS has_s
    FROM typed t
    JOIN (SELECT DISTINCT * FROM vmatch) vm USING (file_path, line_no)
    JOIN (SELECT DISTINCT * FROM smatch) sm USING (file_path, line_no)
    UNION ALL
    SELECT t.*, NULL::INT, NULL::SMALLINT,
           EXISTS (SELECT 1 FROM vmatch vm WHERE vm.file_path = t.file_path AND vm.line_no = t.line_no),
           EXISTS (SELECT 1 FROM smatch sm WHERE sm.file_path = t.file_path AND sm.line_no = t.line_no)
    FROM typed t
    WHERE NOT (EXISTS (SELECT 1 FROM vmatch vm WHERE vm.file_path = t.file_path AND vm.line_no = t.line_no)
           AND EXISTS (SELECT 1 FROM smatch sm WHERE sm.file_path = t.file_path AND sm.line_no = t.line_no))
),
pre AS (
    SELECT e.*,
        CASE WHEN is_short THEN 'short_line'
             WHEN is_long THEN 'field_too_long'
             WHEN first_name IS NULL THEN 'missing_first_name'
             WHEN last_name IS NULL THEN 'missing_last_name'
             WHEN vaccination_date IS NULL THEN 'bad_vaccination_date'
             WHEN NOT has_v THEN 'unknown_vaccine'
             WHEN NOT has_s THEN 'unknown_location'
             WHEN id_status = 'bad' THEN 'bad_individual_id'
             WHEN date_of_birth IS NULL THEN 'bad_date_of_birth'
             WHEN sex_at_birth IS NULL THEN 'bad_sex'
             WHEN id_status = 'valid'
                  AND individual_id NOT IN (SELECT individual_id FROM individuals WHERE individual_id IS NOT NULL)
                  THEN 'unknown_individual'
        END AS pre_reason
    FROM expanded e
),
ranked AS (
    SELECT p.*,
        CASE WHEN pre_reason IS NULL AND id_status = 'valid' THEN
            row_number() OVER (PARTITION BY pre_reason IS NULL AND id_status = 'valid', individual_id, vaccine_id
                               ORDER BY file_path, line_no, vaccine_id, location_id)
        END AS pair_rank
    FROM pre p
),
outcomes AS (
SELECT r.*,
    COALESCE(pre_reason,
             CASE WHEN pair_rank IS NOT NULL AND (pair_rank > 1 OR EXISTS (
                      SELECT 1 FROM vax_history h
                      WHERE h.individual_id = r.individual_id AND h.vaccine_id = r.vaccine_id))
                  THEN 'duplicate_record' END,
             'accepted') AS outcome
FROM ranked r
)
SELECT file_path, line_no, vaccine_id, location_id, outcome FROM outcomes
