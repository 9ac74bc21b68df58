-- The events with a visitor and a time.
SELECT * FROM classified WHERE domain_userid <> '' AND derived_tstamp IS NOT NULL
