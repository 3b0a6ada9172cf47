SELECT record_id, university_id, verdict, missing_fields, unreadable_fields FROM $judged_records
