-- uses clinical views
-- How the denominator narrows, step by step.
SELECT * FROM diag_funnel
