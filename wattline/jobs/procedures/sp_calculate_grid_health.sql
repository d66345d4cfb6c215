()
RETURNS TABLE (stressed_nodes BIGINT)
COMMENT 'The number of nodes that are stressed now'
RETURN SELECT count_if(node_status IN ('STRESSED', 'CRITICAL')) FROM {grid_node}
