-- Reported orders grouped by the least order that chains of shared materials reach.
-- uses: reported_items
WITH RECURSIVE links AS (
    SELECT DISTINCT export_date, a.sales_document, b.sales_document AS other
    FROM reported_items a JOIN reported_items b USING (export_date, material)
), reached AS (
    SELECT export_date, sales_document, sales_document AS origin FROM reported_items
    UNION
    SELECT export_date, other, origin FROM reached JOIN links USING (export_date, sales_document) WHERE origin < other
), members AS (
    SELECT export_date, sales_document, min(origin) AS cluster_id FROM reached GROUP BY export_date, sales_document
), clusters AS (
    SELECT
        export_date, cluster_id, count(DISTINCT sales_document) AS cluster_documents,
        count(DISTINCT material) AS cluster_materials, sum(not_confirmed)::BIGINT AS cluster_not_confirmed
    FROM members JOIN reported_items USING (export_date, sales_document)
    GROUP BY export_date, cluster_id
)
SELECT * FROM members JOIN clusters USING (export_date, cluster_id)
