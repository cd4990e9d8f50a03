SELECT question_id, doc_ids[:3] AS source_ids, best_distance FROM {{question_contexts}}
