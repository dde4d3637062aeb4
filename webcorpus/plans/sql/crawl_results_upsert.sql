-- uses: merged_pages
SELECT * EXCLUDE (offered) FROM merged_pages
