WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM contact_export),
cells AS (
  UNPIVOT (SELECT rid, Id AS row_id, "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c", "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c", "ActiveTrackerCount" FROM numbered) ON "IsDeleted", "HasOptedOutOfEmail", "HasOptedOutOfFax", "DoNotCall", "IsEmailBounced", "pi__Needs_Score_Synced__c", "pi__pardot_hard_bounced__c", "Do_Not_Email__c", "Capitalization_Issue__c", "Dialpad__IsCreatedFromDialpad__c", "Powerdial__c", "OtherLatitude", "OtherLongitude", "MailingLatitude", "MailingLongitude", "pi__score__c", "Loan_Submissions_All_Time__c", "Submissions_Last_30__c", "Modex_12_Months_Average_Monthly__c", "Modex_12_Months_Average__c", "Modex_12_Months_Count__c", "Modex_12_Months_Sum__c", "Modex_Score__c", "Funded_Last_365__c", "Connects__c", "Non_QM_Avg_Loan_Last_12__c", "Non_QM_Percent_of_Total__c", "Non_QM_Units_Last_12__c", "Non_QM_Volume_Last_12__c", "Lexi_Score_Number__c", "Submissions_Last_365__c", "Volume_Rank_LO__c", "Volume_Score_Loan_Originator__c", "Volume_Last_365__c", "Dialpad__TotalNumberOfTimesDialed__c", "Distance__c", "Top_Lender_Volume__c", "Pull_Through__c", "epbLexiScore__c", "Total_Funded__c", "Total_Funded_Units__c", "Total_Submissions__c", "Knowledge_Rating__c", "Preparedness_Rating__c", "Responsiveness_Rating__c", "Birthdate", "ScheduledResumeDateTime", "CreatedDate", "LastModifiedDate", "SystemModstamp", "LastActivityDate", "LastCURequestDate", "LastCUUpdateDate", "LastViewedDate", "LastReferencedDate", "EmailBouncedDate", "FirstCallDateTime", "FirstEmailDateTime", "pi__Pardot_Last_Scored_At__c", "pi__conversion_date__c", "pi__created_date__c", "pi__first_activity__c", "pi__last_activity__c", "Last_Funded__c", "Last_Reassign_Date__c", "Last_Refresh_Date__c", "Last_Submission__c", "Ownership_Lock_Date__c", "nvb_Last_Email_Check__c", "Broker_Approved_Date__c", "Last_Connect__c", "Last_Score_Calculation_Date__c", "Follow_Up_Date__c", "ActiveTrackerCount" INTO NAME "column" VALUE value
),
typed AS (SELECT *, CASE WHEN "column" IN ('IsDeleted', 'HasOptedOutOfEmail', 'HasOptedOutOfFax', 'DoNotCall', 'IsEmailBounced', 'pi__Needs_Score_Synced__c', 'pi__pardot_hard_bounced__c', 'Do_Not_Email__c', 'Capitalization_Issue__c', 'Dialpad__IsCreatedFromDialpad__c', 'Powerdial__c') THEN 'Boolean' WHEN "column" IN ('OtherLatitude', 'OtherLongitude', 'MailingLatitude', 'MailingLongitude', 'pi__score__c', 'Loan_Submissions_All_Time__c', 'Submissions_Last_30__c', 'Modex_12_Months_Average_Monthly__c', 'Modex_12_Months_Average__c', 'Modex_12_Months_Count__c', 'Modex_12_Months_Sum__c', 'Modex_Score__c', 'Funded_Last_365__c', 'Connects__c', 'Non_QM_Avg_Loan_Last_12__c', 'Non_QM_Percent_of_Total__c', 'Non_QM_Units_Last_12__c', 'Non_QM_Volume_Last_12__c', 'Lexi_Score_Number__c', 'Submissions_Last_365__c', 'Volume_Rank_LO__c', 'Volume_Score_Loan_Originator__c', 'Volume_Last_365__c', 'Dialpad__TotalNumberOfTimesDialed__c', 'Distance__c', 'Top_Lender_Volume__c', 'Pull_Through__c', 'epbLexiScore__c', 'Total_Funded__c', 'Total_Funded_Units__c', 'Total_Submissions__c', 'Knowledge_Rating__c', 'Preparedness_Rating__c', 'Responsiveness_Rating__c') THEN 'Double' WHEN "column" IN ('Birthdate', 'ScheduledResumeDateTime', 'CreatedDate', 'LastModifiedDate', 'SystemModstamp', 'LastActivityDate', 'LastCURequestDate', 'LastCUUpdateDate', 'LastViewedDate', 'LastReferencedDate', 'EmailBouncedDate', 'FirstCallDateTime', 'FirstEmailDateTime', 'pi__Pardot_Last_Scored_At__c', 'pi__conversion_date__c', 'pi__created_date__c', 'pi__first_activity__c', 'pi__last_activity__c', 'Last_Funded__c', 'Last_Reassign_Date__c', 'Last_Refresh_Date__c', 'Last_Submission__c', 'Ownership_Lock_Date__c', 'nvb_Last_Email_Check__c', 'Broker_Approved_Date__c', 'Last_Connect__c', 'Last_Score_Calculation_Date__c', 'Follow_Up_Date__c') THEN 'DateTime' WHEN "column" IN ('ActiveTrackerCount') THEN 'Int32' END AS kind FROM cells WHERE value IS NOT NULL AND value <> ''),
failures AS (
  SELECT rid, nullif(row_id, '') AS Id, "column", value, kind,
    'Failed to convert ''' || value || ''' to ' || kind || ' for column ''' || "column" || '''.' AS message
  FROM typed WHERE NOT (CASE WHEN kind = 'Boolean' THEN CAST((CASE WHEN lower(trim(value)) = 'true' THEN true WHEN lower(trim(value)) = 'false' THEN false WHEN value = '1' THEN true WHEN value = '0' THEN false END) IS NOT NULL AS BOOLEAN) WHEN kind = 'Double' THEN CAST((CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(,[0-9]+)*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(replace(trim(value), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END) IS NOT NULL AS BOOLEAN) WHEN kind = 'DateTime' THEN CAST((CASE WHEN substr(value, 1, 4) = '0000' THEN NULL WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END) IS NOT NULL AS BOOLEAN) WHEN kind = 'Int32' THEN CAST((CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END) IS NOT NULL AS BOOLEAN) END)
),
bad AS (SELECT DISTINCT rid FROM failures),
keys AS (SELECT nullif(Id, '') AS k, count(*) AS n FROM contact_export WHERE nullif(Id, '') IS NOT NULL GROUP BY 1),
flags AS (
  SELECT r.rid,
    r.rid IN (SELECT rid FROM bad) AS conversion,
    (nullif(r.Id, '') IS NULL
     OR coalesce((SELECT n FROM keys WHERE k = r.Id) > 1, false)
     OR r.Id IN (SELECT Id FROM contacts)
     OR coalesce((length("Id") + length(regexp_replace("Id", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("MasterRecordId") + length(regexp_replace("MasterRecordId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("AccountId") + length(regexp_replace("AccountId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("LastName") + length(regexp_replace("LastName", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("FirstName") + length(regexp_replace("FirstName", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Salutation") + length(regexp_replace("Salutation", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MiddleName") + length(regexp_replace("MiddleName", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Suffix") + length(regexp_replace("Suffix", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Name") + length(regexp_replace("Name", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 121, false) OR coalesce((length("OtherStreet") + length(regexp_replace("OtherStreet", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("OtherCity") + length(regexp_replace("OtherCity", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("OtherState") + length(regexp_replace("OtherState", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("OtherPostalCode") + length(regexp_replace("OtherPostalCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) OR coalesce((length("OtherCountry") + length(regexp_replace("OtherCountry", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("OtherStateCode") + length(regexp_replace("OtherStateCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("OtherCountryCode") + length(regexp_replace("OtherCountryCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("OtherGeocodeAccuracy") + length(regexp_replace("OtherGeocodeAccuracy", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MailingStreet") + length(regexp_replace("MailingStreet", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MailingCity") + length(regexp_replace("MailingCity", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("MailingState") + length(regexp_replace("MailingState", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("MailingPostalCode") + length(regexp_replace("MailingPostalCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) OR coalesce((length("MailingCountry") + length(regexp_replace("MailingCountry", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("MailingStateCode") + length(regexp_replace("MailingStateCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MailingCountryCode") + length(regexp_replace("MailingCountryCode", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MailingGeocodeAccuracy") + length(regexp_replace("MailingGeocodeAccuracy", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Phone") + length(regexp_replace("Phone", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Fax") + length(regexp_replace("Fax", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("MobilePhone") + length(regexp_replace("MobilePhone", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("HomePhone") + length(regexp_replace("HomePhone", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("OtherPhone") + length(regexp_replace("OtherPhone", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("AssistantPhone") + length(regexp_replace("AssistantPhone", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("ReportsToId") + length(regexp_replace("ReportsToId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("Email") + length(regexp_replace("Email", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("Title") + length(regexp_replace("Title", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 128, false) OR coalesce((length("Department") + length(regexp_replace("Department", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("AssistantName") + length(regexp_replace("AssistantName", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("LeadSource") + length(regexp_replace("LeadSource", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("OwnerId") + length(regexp_replace("OwnerId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("ActionCadenceId") + length(regexp_replace("ActionCadenceId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("ActionCadenceAssigneeId") + length(regexp_replace("ActionCadenceAssigneeId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("ActionCadenceState") + length(regexp_replace("ActionCadenceState", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("CreatedById") + length(regexp_replace("CreatedById", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("LastModifiedById") + length(regexp_replace("LastModifiedById", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("EmailBouncedReason") + length(regexp_replace("EmailBouncedReason", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("PhotoUrl") + length(regexp_replace("PhotoUrl", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Jigsaw") + length(regexp_replace("Jigsaw", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) OR coalesce((length("JigsawContactId") + length(regexp_replace("JigsawContactId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) OR coalesce((length("Pronouns") + length(regexp_replace("Pronouns", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("GenderIdentity") + length(regexp_replace("GenderIdentity", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("ActivityMetricId") + length(regexp_replace("ActivityMetricId", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("ContactSource") + length(regexp_replace("ContactSource", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("TitleType") + length(regexp_replace("TitleType", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("DepartmentGroup") + length(regexp_replace("DepartmentGroup", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__campaign__c") + length(regexp_replace("pi__campaign__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__conversion_object_name__c") + length(regexp_replace("pi__conversion_object_name__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__conversion_object_type__c") + length(regexp_replace("pi__conversion_object_type__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__first_search_term__c") + length(regexp_replace("pi__first_search_term__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__first_search_type__c") + length(regexp_replace("pi__first_search_type__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__grade__c") + length(regexp_replace("pi__grade__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10, false) OR coalesce((length("pi__url__c") + length(regexp_replace("pi__url__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__utm_campaign__c") + length(regexp_replace("pi__utm_campaign__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__utm_content__c") + length(regexp_replace("pi__utm_content__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__utm_medium__c") + length(regexp_replace("pi__utm_medium__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__utm_source__c") + length(regexp_replace("pi__utm_source__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("pi__utm_term__c") + length(regexp_replace("pi__utm_term__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("NMLS_ID__c") + length(regexp_replace("NMLS_ID__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Type__c") + length(regexp_replace("Type__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false) OR coalesce((length("nvb_Email_Result__c") + length(regexp_replace("nvb_Email_Result__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("nvb_Email_Status__c") + length(regexp_replace("nvb_Email_Status__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Ownership_Status__c") + length(regexp_replace("Ownership_Status__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false) OR coalesce((length("nvb_Email_Check__c") + length(regexp_replace("nvb_Email_Check__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false) OR coalesce((length("Modex_Branch_NMLS_Id__c") + length(regexp_replace("Modex_Branch_NMLS_Id__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Company_NMLS_Id__c") + length(regexp_replace("Modex_Company_NMLS_Id__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Company_Name__c") + length(regexp_replace("Modex_Company_Name__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Company_Website__c") + length(regexp_replace("Modex_Company_Website__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Current_Job__c") + length(regexp_replace("Modex_Current_Job__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Employer_Name__c") + length(regexp_replace("Modex_Employer_Name__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Facebook__c") + length(regexp_replace("Modex_Facebook__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Financial_Services_History__c") + length(regexp_replace("Modex_Financial_Services_History__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_ID__c") + length(regexp_replace("Modex_ID__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Jobs_within_10_years__c") + length(regexp_replace("Modex_Jobs_within_10_years__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Linkedin__c") + length(regexp_replace("Modex_Linkedin__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Office_Phone__c") + length(regexp_replace("Modex_Office_Phone__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Modex_Other_Email__c") + length(regexp_replace("Modex_Other_Email__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("Modex_Other_Phone__c") + length(regexp_replace("Modex_Other_Phone__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length("Modex_Personal_Email__c") + length(regexp_replace("Modex_Personal_Email__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("Modex_Transaction_Summary__c") + length(regexp_replace("Modex_Transaction_Summary__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Twitter__c") + length(regexp_replace("Modex_Twitter__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Type__c") + length(regexp_replace("Modex_Type__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_URL__c") + length(regexp_replace("Modex_URL__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Modex_Work_Email__c") + length(regexp_replace("Modex_Work_Email__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 80, false) OR coalesce((length("Modex_Zillow__c") + length(regexp_replace("Modex_Zillow__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Phone_Check__c") + length(regexp_replace("Phone_Check__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false) OR coalesce((length("Primary_Campaign__c") + length(regexp_replace("Primary_Campaign__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Case_Safe_ID__c") + length(regexp_replace("Case_Safe_ID__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false) OR coalesce((length("Dialpad__Powerdialer_Assigned_List__c") + length(regexp_replace("Dialpad__Powerdialer_Assigned_List__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1000, false) OR coalesce((length("Dialpad__Powerdialer_Dialed_List__c") + length(regexp_replace("Dialpad__Powerdialer_Dialed_List__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1000, false) OR coalesce((length("Dialpad__Powerdialer_Last_Dialed_via__c") + length(regexp_replace("Dialpad__Powerdialer_Last_Dialed_via__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 18, false) OR coalesce((length("Dialpad__Timezone__c") + length(regexp_replace("Dialpad__Timezone__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("Zoho_LO_ID__c") + length(regexp_replace("Zoho_LO_ID__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("LexiScoreVersion__c") + length(regexp_replace("LexiScoreVersion__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 5, false) OR coalesce((length("Top_Lender__c") + length(regexp_replace("Top_Lender__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 255, false) OR coalesce((length("MCAE_Company_Name__c") + length(regexp_replace("MCAE_Company_Name__c", '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 1300, false)) AS constraint_
  FROM numbered r
)
SELECT count(*) AS rows_read,
  count(*) FILTER (WHERE NOT conversion AND NOT constraint_) AS rows_accepted,
  count(*) FILTER (WHERE conversion OR constraint_) AS rows_rejected,
  count(*) FILTER (WHERE conversion) AS rejected_conversion,
  count(*) FILTER (WHERE NOT conversion AND constraint_) AS rejected_constraint
FROM flags
