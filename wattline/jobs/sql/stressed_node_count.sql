-- Nodes whose status is STRESSED or CRITICAL.
SELECT count(*) FILTER (WHERE node_status IN ('STRESSED', 'CRITICAL')) AS stressed_nodes FROM grid_node
