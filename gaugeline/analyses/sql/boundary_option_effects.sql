-- uses: overall_summary
WITH choices AS (
    SELECT study, variable, nse, CAST(generate_subscripts(digits, 1) AS INT) AS boundary_no,
           CAST(unnest(digits) AS INT) AS option_digit
    FROM (
        SELECT *, regexp_extract_all(regexp_extract(event_name, 'combo_([0-9]+)', 1), '[0-9]') AS digits
        FROM overall_summary JOIN model_runs USING (run_id) WHERE study IS NOT NULL AND nse IS NOT NULL
    )
)
SELECT *, mean_nse - (
    SELECT avg(nse) FROM choices AS other
    WHERE other.study = own.study AND other.variable = own.variable AND other.boundary_no = own.boundary_no
      AND other.option_digit != own.option_digit) AS effect
FROM (
    SELECT study, variable, boundary_no, option_digit, count(*) AS runs, avg(nse) AS mean_nse FROM choices GROUP BY ALL
) AS own
