-- uses: verdicts
SELECT row_id, mrn, rpm_qualified FROM verdicts WHERE facility = 'office_visit'
