-- uses clinical views
-- Patients whose classification contradicts their results.
SELECT * FROM diag_numerator_audit
