FROM $replay_search_log
