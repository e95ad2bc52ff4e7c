"""Writers: clustered tables, region rewrites, resumable block writes, array-store export."""
