-- uses: verdicts
SELECT row_id, mrn, rpm_qualified, rpm_monitoring_reason FROM verdicts WHERE facility = 'office_visit'
