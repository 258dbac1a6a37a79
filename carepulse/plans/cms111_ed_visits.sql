-- uses clinical views
-- 2024 ED visits by value set or emergency class, lasting more than 0 minutes.
SELECT * FROM ed_visits
