SELECT payload_id, dataset, shape, len(records)::INT AS record_count FROM opened_responses
