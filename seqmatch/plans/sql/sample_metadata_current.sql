SELECT sample_id, site_code, collected_on, location, specimen, submitted_at, location_key FROM meta_current
