SELECT archive_id, school_year,
       printf('%d/asr_%02d%02d', office_id, (school_year - 1) % 100, school_year % 100) AS folder
FROM zip_archives
