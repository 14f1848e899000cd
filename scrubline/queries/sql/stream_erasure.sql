SELECT record_id, if(matched, 'matching', 'non_matching') AS side, raw_line FROM feed_verdicts
