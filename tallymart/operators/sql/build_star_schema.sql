SELECT * EXCLUDE (feed_seq, received_at) FROM accepted_facts
