-- Distinct valid lines of the diagnosis code list.
WITH codes AS (
  SELECT DISTINCT trim(name) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
  WHERE trim(name) <> '' AND regexp_full_match(upper(trim(code)), '[A-Z][0-9]{2}[0-9X]?')
)
SELECT name, code FROM codes
