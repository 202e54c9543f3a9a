SELECT date_trunc('hour', epoch_ms(timestamp)) AS window_start, action,
       count(DISTINCT (id, version))::BIGINT AS n_changes, count(DISTINCT id)::BIGINT AS n_nodes
FROM node_changes GROUP BY ALL
