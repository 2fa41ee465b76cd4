-- uses: reconcile_row_counts
SELECT dataset, loaded_rows AS row_count FROM reconcile_row_counts
