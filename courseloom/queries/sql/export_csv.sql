SELECT section AS data_set, record_key, list_transform(field_values, lambda cell: coalesce(cell, '')) AS field_values
FROM $export_json
WHERE section IN ('universities', 'courses')
