-- Whether object_key is regular, as a condition.
regexp_full_match(object_key, 'hourly/data/[0-9]{4}/[A-Za-z0-9-]+-[0-9]{4}\.gz')
AND object_key[13:16] = object_key[-7:-4]
