-- Connected components of wallet / retailer / agent / mobile nodes linked by holder rows.
WITH RECURSIVE links AS (
  SELECT 'wallet:' || ret_wallet_id AS a, 'wallet:' || ret_wallet_id AS b FROM wallet_holders
  UNION SELECT 'wallet:' || ret_wallet_id, 'retailer:' || retailer_id FROM wallet_holders WHERE retailer_id IS NOT NULL
  UNION SELECT 'wallet:' || ret_wallet_id, 'agent:' || agent_code FROM wallet_holders WHERE agent_code IS NOT NULL
  UNION SELECT 'wallet:' || ret_wallet_id, 'mobile:' || mobile_no FROM wallet_holders WHERE mobile_no IS NOT NULL
), edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(node, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node
), comp AS (SELECT node, min(other) AS cluster_key FROM reach GROUP BY node
), sizes AS (
  SELECT cluster_key, count(*) AS cluster_size,
         count(*) FILTER (WHERE starts_with(node, 'wallet:')) AS wallets
  FROM comp GROUP BY cluster_key
)
SELECT split_part(node, ':', 1) AS node_type, substr(node, strpos(node, ':') + 1) AS node_id,
       cluster_key, cluster_size, wallets
FROM comp JOIN sizes USING (cluster_key)
