-- Distinct valid cancer codes with the smallest name.
SELECT code, min(name) AS name, length(code)::INTEGER AS code_length FROM (
  SELECT trim(name) AS name, upper(trim(code)) AS code FROM cancer_codes
) WHERE regexp_full_match(code, '[A-Z][0-9]{2}[0-9X]?') GROUP BY code
