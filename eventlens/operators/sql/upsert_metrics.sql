-- uses: current_metrics
-- Merging any later batch into the compacted earlier revisions gives the compaction of all revisions.
SELECT * FROM current_metrics
