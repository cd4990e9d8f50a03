-- The Shapley formula, leaf by leaf: every coalition of the inputs on the leaf's path.
WITH RECURSIVE branches AS (
    SELECT child.node_id, parent.node_id AS parent_id, parent.feature,
           if(child.node_id = parent.no_id, parent.threshold, '-inf') AS low,
           if(child.node_id = parent.yes_id, parent.threshold, 'inf') AS high,
           child.cover / parent.cover AS share
    FROM model_trees parent JOIN model_trees child ON child.node_id IN (parent.yes_id, parent.no_id)
), paths AS (
    SELECT node_id AS leaf_id, branches.*
    FROM branches SEMI JOIN (FROM model_trees WHERE feature IS NULL) USING (node_id)
    UNION ALL
    SELECT leaf_id, branches.* FROM paths JOIN branches ON branches.node_id = paths.parent_id
), conditions AS (
    SELECT leaf_id, feature, max(low) AS low, min(high) AS high, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature) - 1) AS mask,
           (count(*) OVER (PARTITION BY leaf_id))::INT AS n
    FROM paths
    GROUP BY leaf_id, feature
), worth AS (
    SELECT leaf_id, met, coalition,
           product(if(coalition & mask > 0, (met & mask > 0)::INT, share)) AS chance
    FROM conditions, unnest(range(1 << n)) a(met), unnest(range(1 << n)) b(coalition)
    GROUP BY ALL
), shapley AS (
    SELECT c.leaf_id, c.feature, absent.met,
           sum(leaf_value * (present.chance - absent.chance)
               * gamma(bit_count(absent.coalition) + 1)
               * gamma(n - bit_count(absent.coalition)) / gamma(n + 1)) AS contribution
    FROM conditions c
    JOIN model_trees ON node_id = c.leaf_id
    JOIN worth absent ON absent.leaf_id = c.leaf_id AND absent.coalition & mask = 0
    JOIN worth present ON (present.leaf_id, present.met, present.coalition)
                        = (c.leaf_id, absent.met, absent.coalition + mask)
    GROUP BY ALL
), cells AS MATERIALIZED {{held_out_values}},
patterns AS (
    SELECT row_id, leaf_id,
           sum(if(feature_value >= low AND feature_value < high, mask, 0))::BIGINT AS met
    FROM cells JOIN conditions USING (feature)
    GROUP BY ALL
), summed AS (
    SELECT row_id, feature, sum(contribution) AS contribution
    FROM patterns JOIN shapley USING (leaf_id, met)
    GROUP BY ALL
)
SELECT row_id, feature, feature_value, coalesce(contribution, 0) AS contribution,
       (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM model_trees leaf JOIN model_trees root USING (tree_id)
        WHERE root.node_depth = 0) AS base_value
FROM cells LEFT JOIN summed USING (row_id, feature)
