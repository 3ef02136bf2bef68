SELECT * FROM {{typed_records}} WHERE starts_with(file_name, 'vul_sightings_') AND ends_with(file_name, '.json')
