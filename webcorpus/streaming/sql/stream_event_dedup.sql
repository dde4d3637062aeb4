SELECT DISTINCT event_id, execution_id, cluster_name, kind, ts, node, exit_code FROM monitor_events
