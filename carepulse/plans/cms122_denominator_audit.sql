-- uses clinical views
-- Independent recount of the denominator.
SELECT * FROM diag_denominator_audit
